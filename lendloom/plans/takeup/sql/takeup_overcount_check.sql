-- uses: takeup_dashboard_refresh
SELECT offer_month, customers, summed_customers, customers_disbursed, summed_customers_disbursed,
    100 * (summed_customers - customers) / customers AS overcount_pct
FROM (
    SELECT offer_month, count(DISTINCT customer_id) AS customers, count(DISTINCT taker) AS customers_disbursed
    FROM offer_outcomes
    GROUP BY ALL
)
JOIN (
    SELECT offer_month, sum(total_customers)::BIGINT AS summed_customers,
        sum(customers_disbursed)::BIGINT AS summed_customers_disbursed
    FROM takeup_dashboard_refresh
    GROUP BY ALL
) USING (offer_month)
