WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT *, list(line) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
    FROM lines
),
repeats AS (
    SELECT *, len(three) = 3 AND regexp_matches(array_to_string(three, ''), '[^ \t\v\f\r]')
        AND row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_removed
    FROM repeats
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS remainder
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, coalesce(remainder, text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
