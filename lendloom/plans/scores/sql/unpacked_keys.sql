SELECT *, string_split(primary_key, '|') AS pieces, split_part(feed, '_', 2) AS delivery,
    starts_with(feed, 'new_') AS is_new,
    CASE WHEN regexp_full_match(pieces[3], '\d{4}-\d\d-\d\d') AND pieces[3] >= '0001'
        THEN TRY_CAST(pieces[3] AS DATE) END AS period
FROM propensity_feeds
