-- uses: offer_outcomes
SELECT offer_month, product_code, age_tier,
    count(DISTINCT customer_id) AS total_customers, sum(offered) AS total_limit,
    count(DISTINCT taker) AS customers_disbursed, sum(taken) AS total_limit_disbursed,
    (20000 * count(DISTINCT taker) // count(DISTINCT customer_id) + 1) // 2 / 100
        AS take_up_rate_pct_by_customer,
    ((2000000 * sum(taken))::HUGEINT // nullif((100 * sum(offered))::HUGEINT, 0) + 1) // 2 / 100
        AS take_up_rate_pct_by_limit
FROM offer_outcomes
GROUP BY ALL
