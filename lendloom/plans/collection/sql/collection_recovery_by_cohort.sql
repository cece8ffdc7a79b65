-- uses: collection_population
SELECT cohort_month, count(DISTINCT customer_id) AS bad_customers,
    count(*) FILTER (payment_outcome = 'Paid') AS recovered,
    count(*) FILTER (payment_outcome = 'Delinquent') AS still_delinquent,
    (20000 * recovered + bad_customers) // nullif(2 * bad_customers, 0) / 100 AS recovery_rate_pct,
    round(avg(plafond) FILTER (payment_outcome = 'Paid')) AS avg_plafond_recovered,
    round(avg(plafond) FILTER (payment_outcome = 'Delinquent')) AS avg_plafond_delinquent
FROM collection_population
WHERE flag_bad_customer = 1
GROUP BY cohort_month
