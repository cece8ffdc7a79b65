-- uses: offer_score_attachment
WITH decided AS (
    SELECT DISTINCT o.business_date, o.customer_id, source, propensity_score, propensity_score_bin,
        customer_risk_status, total_balance,
        CASE WHEN upper(trim(customer_risk_status, ' ')) = 'HIGH' THEN 'high risk'
            WHEN total_balance < 100000 THEN 'low balance'
            WHEN propensity_score_bin < 7 THEN 'low propensity'
            WHEN customer_risk_status IS NULL OR total_balance IS NULL OR propensity_score_bin IS NULL
                OR (propensity_score BETWEEN 0 AND 1) IS NOT TRUE THEN 'unknown'
            ELSE 'target' END AS decision
    FROM offer_score_attachment o
    LEFT JOIN customer_snapshots c
        ON c.customer_id = o.customer_id AND c.business_date = date_trunc('month', o.business_date)::DATE - 1
)
SELECT *, CASE WHEN decision = 'target'
    THEN rank() OVER (PARTITION BY business_date, source, decision ORDER BY propensity_score DESC) END AS priority
FROM decided
