-- uses: propensity_score_consolidation
WITH scored AS (
    SELECT *, strftime(period, '%Y-%m') AS score_month,
        count(*) OVER (PARTITION BY source, customer_id, period) AS copies
    FROM propensity_score_consolidation
), expected AS (
    SELECT printf('2025-%02d', range) AS score_month, unnest(['new', 'carry over']) AS source
    FROM range(1, 12)
)
SELECT score_month, source, count(customer_id) AS score_rows, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (flag_takeup = 1) AS customers_disbursed,
    count(DISTINCT (customer_id, period)) FILTER (copies > 1) AS duplicate_keys,
    score_rows - count(*) FILTER (propensity_score BETWEEN 0 AND 1) AS bad_scores,
    list_sort(list_distinct(list(model_iteration))) AS iterations,
    CASE WHEN score_rows = 0 THEN 'missing' WHEN duplicate_keys + bad_scores > 0 THEN 'failed'
        ELSE 'passed' END AS verdict
FROM scored
FULL JOIN expected USING (score_month, source)
GROUP BY score_month, source
