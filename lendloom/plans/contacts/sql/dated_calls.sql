SELECT *,
    CASE WHEN regexp_full_match(call_date, '\d{4}-\d\d-\d\d') AND call_date >= '0001'
        THEN TRY_CAST(call_date AS DATE) END AS call_day
FROM collection_calls
