-- uses: takeup_dashboard_refresh
SELECT (3 - grouping(offer_month) - grouping(source) - grouping(campaign_segment))::INT AS grain,
    offer_month, source, campaign_segment,
    sum(c.total_customers)::BIGINT AS total_customers,
    sum(c.customers_disbursed)::BIGINT AS customers_disbursed,
    sum(c.total_customers - c.customers_disbursed)::BIGINT AS customers_not_disbursed,
    sum(total_limit)::DOUBLE / 1000000 AS total_limit_millions,
    100 * sum(c.customers_disbursed) / sum(c.total_customers) AS take_up_rate_pct_by_customer,
    (100 * sum(total_limit_disbursed))::DOUBLE / nullif(sum(total_limit), 0) AS take_up_rate_pct_by_limit,
    sum(total_limit)::DOUBLE / sum(c.total_customers) AS avg_limit_per_customer,
    100 * sum(if(propensity_score_bin >= 7, c.total_customers, 0)) / sum(c.total_customers)
        AS pct_high_propensity_customers
FROM takeup_dashboard_refresh c
GROUP BY ROLLUP (offer_month, source, campaign_segment)
