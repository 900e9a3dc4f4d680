WITH shifted AS (
    SELECT root, name, mtime,
           timezone('America/Sao_Paulo', timezone('UTC', mtime)) AS local_time,
           (epoch_us(mtime) - epoch_us(local_time)) // 1000000 AS behind
    FROM file_listing
)
SELECT root, name, mtime, local_time,
       replace(strftime(local_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || printf('-%02d:%02d', behind // 3600, behind // 60 % 60)
           || if(behind % 60 = 0, '', printf(':%02d', behind % 60)) AS iso_time
FROM shifted
