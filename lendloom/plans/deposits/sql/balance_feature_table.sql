WITH windows AS (
    SELECT last_day(month) AS feature_date, window_months, month - to_months(window_months - 1) AS opens
    FROM generate_series(DATE '2024-12-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS months (month),
        unnest([3, 6, 12]) AS lengths (window_months)
), series AS (
    SELECT customer_id, grouping(account_type) = 1 AS all_types, account_type, full_date, sum(total_balance) AS balance
    FROM account_balances
    WHERE source_table = 'CORE' AND full_date = last_day(full_date) AND customer_id IS NOT NULL
        AND total_balance IS NOT NULL
    GROUP BY customer_id, full_date, ROLLUP (account_type)
), held AS (
    SELECT *,
        CASE WHEN date_diff('month', lag(full_date) OVER by_date, full_date) = 1 THEN lag(balance) OVER by_date END
            AS earlier
    FROM series
    JOIN windows ON full_date BETWEEN opens AND feature_date
    WINDOW by_date AS (
        PARTITION BY feature_date, window_months, customer_id, all_types, account_type ORDER BY full_date
    )
), features AS (
    SELECT feature_date, customer_id, all_types, account_type, window_months, count(*) AS months,
        max(balance) FILTER (full_date = feature_date) AS balance_latest, min(balance) AS balance_min,
        max(balance) AS balance_max, avg(balance) AS balance_avg,
        stddev_samp(balance ORDER BY full_date) AS balance_stdev,
        balance_latest / nullif(balance_avg, 0) AS latest_over_avg,
        last(balance ORDER BY full_date) - first(balance ORDER BY full_date) AS balance_diff,
        count(*) FILTER (earlier > 0 AND 4 * (balance - earlier) >= earlier) AS rises_25pct,
        count(*) FILTER (earlier > 0 AND 4 * (earlier - balance) >= earlier) AS falls_25pct
    FROM held
    GROUP BY feature_date, customer_id, all_types, account_type, window_months
)
SELECT part.*, part.balance_avg / nullif(whole.balance_avg, 0) AS share_of_all
FROM features part
JOIN features whole USING (feature_date, customer_id, window_months)
WHERE whole.all_types
