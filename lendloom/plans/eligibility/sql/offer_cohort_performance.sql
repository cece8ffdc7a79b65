-- uses: eligible_offer_panel
SELECT business_date, is_carry_over_offer, count(*) AS total_offers, count(DISTINCT id_number) AS persons,
    count(*) FILTER (flag_takeup = 1) AS total_takeup, 100 * total_takeup / total_offers AS takeup_rate_pct,
    avg(start_date - created_date) FILTER (flag_takeup = 1) AS avg_days_to_takeup
FROM eligible_offer_panel
GROUP BY business_date, is_carry_over_offer
