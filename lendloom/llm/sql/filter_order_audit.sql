WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')
        ) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, quality = 1 AS good, toxic = 1 AS bad, count(*) AS n
    FROM failures
    LEFT JOIN labels USING (doc_id)
    GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM kinds, orders, range(1, 6) AS steps (step)
)
SELECT part, filter_order, step::INT AS step,
    sum(if(gone OR fails, 0, n))::BIGINT AS kept,
    sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
    sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
    sum(if(fails AND length(failed) = 1, n, 0))::BIGINT AS unique_fails,
    sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
    sum(if(fails AND NOT gone AND bad, n, 0))::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step
