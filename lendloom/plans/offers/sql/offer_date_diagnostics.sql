WITH cells AS (
    SELECT strftime(business_date, '%Y-%m') AS snapshot_month,
        strftime(agreement_agreed_at, '%Y-%m') AS agreement_month,
        (business_date - agreement_agreed_at::DATE)::INT AS days_diff,
        count(*) AS records, count(DISTINCT customer_id) AS customers
    FROM (SELECT DISTINCT * FROM offer_snapshots WHERE offer_status = 'ENABLED')
    GROUP BY ALL
)
SELECT *, 100 * records / sum(records) OVER (PARTITION BY snapshot_month) AS pct_of_month
FROM cells
