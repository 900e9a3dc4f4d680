SELECT product_id, extension, updated_at, (last_step - step)::INT AS missed
FROM (SELECT *, max(step) OVER () AS last_step FROM offers)
WHERE step > last_step - 3
QUALIFY step = max(step) OVER (PARTITION BY product_id)
