WITH entries AS (
    SELECT event_name, unnest(event_props) AS entry FROM app_events
), typed AS (
    SELECT event_name, entry.key AS property_key, entry.value.bool_value AS b,
        CASE WHEN b IS NULL THEN entry.value.int_value END AS i,
        CASE WHEN b IS NULL AND i IS NULL THEN entry.value.float_value END AS f,
        CASE WHEN b IS NULL AND i IS NULL AND f IS NULL THEN entry.value.string_value END AS s,
        coalesce(i::DOUBLE, f) AS number
    FROM entries
    WHERE entry IS NOT NULL
)
SELECT event_name, property_key, count(*) AS entries, count(b) AS bools, count(i) AS ints, count(f) AS floats,
    count(s) AS strings, count(*) - bools - ints - floats - strings AS empties,
    min(number) FILTER (NOT isnan(number)) AS min_number, max(number) FILTER (NOT isnan(number)) AS max_number,
    count(DISTINCT s) AS distinct_strings
FROM typed
GROUP BY event_name, property_key
