-- uses: offer_outcomes
SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(offer_month) = 0, 'offer_month', NULL), if(grouping(source) = 0, 'source', NULL),
        if(grouping(campaign_segment) = 0, 'campaign_segment', NULL),
        if(grouping(product_code) = 0, 'product_code', NULL), if(grouping(risk_bracket) = 0, 'risk_bracket', NULL),
        if(grouping(limit_tier) = 0, 'limit_tier', NULL), if(grouping(propensity_tier) = 0, 'propensity_tier', NULL)
    ), ''), 'all') AS grain,
    offer_month, source, campaign_segment, product_code, risk_bracket, limit_tier, propensity_tier,
    count(DISTINCT customer_id) AS total_customers, sum(offered) AS total_limit,
    count(DISTINCT taker) AS customers_disbursed, sum(taken) AS total_limit_disbursed,
    (20000 * count(DISTINCT taker) // count(DISTINCT customer_id) + 1) // 2 / 100
        AS take_up_rate_pct_by_customer,
    ((2000000 * sum(taken))::HUGEINT // nullif((100 * sum(offered))::HUGEINT, 0) + 1) // 2 / 100
        AS take_up_rate_pct_by_limit
FROM offer_outcomes
GROUP BY CUBE (offer_month, source, campaign_segment, product_code, risk_bracket, limit_tier, propensity_tier)
HAVING count(*) > 0
