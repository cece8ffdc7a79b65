-- uses: eligible_offer_panel, propensity_score_consolidation
WITH scored AS (
    SELECT p.*, (
        SELECT max(propensity_score_bin)
        FROM propensity_score_consolidation s
        WHERE s.customer_id = p.customer_id AND last_day(s.period) = p.business_date
    ) AS scores_bin
    FROM eligible_offer_panel p
)
SELECT o.business_date, o.customer_id, count(*) AS offer_sequence_number,
    count(*) FILTER (h.business_date < o.business_date AND h.flag_takeup = 0) AS rejection_count,
    rejection_count / offer_sequence_number AS offer_fatigue_index,
    (o.business_date - min(h.created_date))::INT AS days_since_first_offer, o.scores_bin,
    list(h.scores_bin ORDER BY h.business_date DESC)[2] AS previous_scores_bin,
    o.scores_bin - previous_scores_bin AS score_trend
FROM scored o
JOIN scored h ON h.customer_id = o.customer_id AND h.business_date <= o.business_date
GROUP BY o.business_date, o.customer_id, o.scores_bin
