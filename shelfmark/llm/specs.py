"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from shelfmark.llm.quality import NAVIGATION_LABELS, BOILERPLATE_NOTICES

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT n, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM places WINDOW w AS (PARTITION BY n ORDER BY place)
), repeats AS (
    SELECT n, count(DISTINCT covered) AS words
    FROM (
        SELECT n, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY n, triple) > 1)
    )
    GROUP BY n
), lines AS (
    SELECT n, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT n, string_split(body, chr(10)) AS parts FROM texts)
), measured AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        len([w FOR w IN words IF regexp_full_match(w, '[|»›•·>/]')]) AS gaps,
        length(regexp_replace(line, '[^#*$%&|<>!?]', '', 'g'))
            - len(regexp_extract_all(line, '[^!?][!?]')) AS noise
    FROM lines
), judged AS (
    SELECT *,
        CASE
            WHEN len(words) = 0 THEN NULL
            WHEN length(line) <= 200 AND regexp_matches(lower(line), '{"|".join(BOILERPLATE_NOTICES)}')
                THEN 'boilerplate'
            WHEN length(line) <= 200
                AND regexp_full_match(lower(line), '\W*({"|".join(NAVIGATION_LABELS)})\W*')
                OR gaps >= 2 AND length(line) <= 40 * (gaps + 1)
                THEN 'navigation'
            WHEN NOT regexp_matches(line, '[.!?…।؟]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]')
                OR noise > length(line) * 0.1::DOUBLE
                THEN 'punctuation'
        END AS rule
    FROM measured
), cleaned AS (
    SELECT n,
        count(*) FILTER (len(words) > 0) - count(DISTINCT line) FILTER (len(words) > 0) AS repeats,
        count(*) FILTER (rule = 'boilerplate') AS n_boilerplate,
        count(*) FILTER (rule = 'navigation') AS n_navigation,
        count(*) FILTER (rule = 'punctuation') AS n_punctuation,
        coalesce(sum(length(line)) FILTER (rule IS NOT NULL) / sum(length(line)), 0) AS lost_share,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (rule IS NULL), '') AS clean_text
    FROM judged
    GROUP BY n
)
SELECT doc_id,
    len(texts.words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    cleaned.repeats AS n_dup_lines,
    coalesce(repeats.words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.5 AS kept,
    n_boilerplate, n_navigation, n_punctuation, lost_share, clean_text
FROM texts JOIN cleaned USING (n) LEFT JOIN repeats USING (n)
"""
