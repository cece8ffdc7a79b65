WITH windows AS (
    SELECT last_day(month) AS feature_date, window_months, month - to_months(window_months - 1) AS opens
    FROM generate_series(DATE '2024-12-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS months (month),
        unnest([1, 3, 6, 12]) AS lengths (window_months)
), dated AS (
    SELECT *, transaction_datetime::DATE AS day,
        count(*) OVER (PARTITION BY customer_id, transaction_category, transaction_datetime::DATE) AS of_day
    FROM bank_transactions
    WHERE transaction_status = 'SUCCEED' AND customer_id IS NOT NULL
)
SELECT feature_date, customer_id, transaction_category, window_months, count(*) AS transactions,
    count(DISTINCT day) AS active_days, max(of_day) AS daily_max, feature_date - max(day) AS days_since_latest,
    coalesce(sum(transaction_amount), 0) AS amount_sum, avg(transaction_amount) AS amount_avg,
    quantile_disc(transaction_amount, 0.25) AS amount_pct25, quantile_disc(transaction_amount, 0.75) AS amount_pct75
FROM dated
JOIN windows ON day BETWEEN opens AND feature_date
GROUP BY feature_date, customer_id, transaction_category, window_months
