-- uses: person_bridge, eligible_offer_panel, collection_population, propensity_score_consolidation, offer_base_snapshot, offer_demographics, offer_campaign_attribution, takeup_dashboard_refresh, takeup_monthly_summary
SELECT table_name, job, 'missing' AS found, NULL::VARCHAR AS changed_inputs, true AS rebuilt, row_count
FROM (
    SELECT 'person_bridge', 'person_bridge', count(*) FROM person_bridge
    UNION ALL SELECT 'eligible_offer_panel', 'eligible_offer_panel', count(*) FROM eligible_offer_panel
    UNION ALL SELECT 'collection_feature_mart', 'collection_feature_mart', count(*) FROM collection_population
    UNION ALL SELECT 'propensity_scores', 'propensity_score_consolidation', count(*) FROM propensity_score_consolidation
    UNION ALL SELECT 'offer_snapshot', 'takeup_dashboard_refresh', count(*) FROM offer_base_snapshot
    UNION ALL SELECT 'offer_demographics', 'takeup_dashboard_refresh', count(*) FROM offer_demographics
    UNION ALL SELECT 'offer_campaigns', 'takeup_dashboard_refresh', count(*) FROM offer_campaign_attribution
    UNION ALL SELECT 'offer_outcomes', 'takeup_dashboard_refresh', count(*) FROM offer_campaign_attribution
    UNION ALL SELECT 'takeup_cube', 'takeup_dashboard_refresh', count(*) FROM takeup_dashboard_refresh
    UNION ALL SELECT 'takeup_monthly_summary', 'takeup_dashboard_refresh', count(*) FROM takeup_monthly_summary
) AS counted (table_name, job, row_count)
