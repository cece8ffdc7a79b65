-- uses: offer_campaign_attribution, offer_score_attachment, offer_disbursement_match
SELECT o.*, strftime(o.key_date, '%Y-%m') AS offer_month, g.age_tier, c.campaign_segment, c.campaign_category,
    s.propensity_score_bin, s.propensity_tier,
    CASE WHEN limit_offer > 20000000 THEN '>20M' WHEN limit_offer > 10000000 THEN '10-20M'
        WHEN limit_offer >= 5000000 THEN '5-10M' WHEN limit_offer >= 0 THEN '<5M'
        ELSE 'Unknown' END AS limit_tier,
    coalesce(limit_offer, 0) AS offered,
    if(flag_disburse = 1, offered, 0) AS taken,
    CASE WHEN flag_disburse = 1 THEN o.customer_id END AS taker
FROM offer_base_snapshot o
JOIN offer_demographics g USING (business_date, loan_offer_id)
JOIN offer_campaign_attribution c USING (business_date, loan_offer_id)
JOIN offer_score_attachment s USING (business_date, loan_offer_id)
JOIN offer_disbursement_match d USING (business_date, loan_offer_id)
WHERE o.key_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-31'
