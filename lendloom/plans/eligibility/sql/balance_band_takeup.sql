-- uses: eligible_offer_panel
SELECT is_carry_over_offer, balance_tier_description, customer_risk_status, count(*) AS offers,
    count(*) FILTER (flag_takeup = 1) AS takeups, 100 * takeups / offers AS takeup_rate_pct,
    avg(total_balance) AS avg_balance
FROM eligible_offer_panel p
LEFT JOIN customer_snapshots c
    ON c.customer_id = p.customer_id AND c.business_date = last_day(p.business_date - INTERVAL 1 MONTH)
GROUP BY is_carry_over_offer, balance_tier_description, customer_risk_status
