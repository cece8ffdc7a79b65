-- uses: offer_campaign_attribution, offer_score_attachment
SELECT business_date, loan_offer_id, o.customer_id, o.product_code, o.risk_bracket, o.limit_offer, o.key_date, o.source,
    g.age_tier, c.campaign_segment, c.campaign_category, c.risk_group, c.ews_calibrated_scores_bin,
    s.propensity_score, s.propensity_score_bin, s.model_iteration
FROM offer_campaign_attribution c
JOIN offer_base_snapshot o USING (business_date, loan_offer_id)
JOIN offer_demographics g USING (business_date, loan_offer_id)
JOIN offer_score_attachment s USING (business_date, loan_offer_id)
