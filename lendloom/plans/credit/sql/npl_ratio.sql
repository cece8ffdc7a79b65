SELECT business_date, deal_type, -sum(outstanding) AS total_balance,
    -sum(if(collectability BETWEEN 3 AND 5, outstanding, 0)) AS npl_balance,
    coalesce(sum(impairment_drawn), 0) + coalesce(sum(impairment_undrawn), 0) AS impairment,
    (100 * npl_balance)::DOUBLE / nullif(total_balance, 0) AS npl_ratio_pct,
    (100 * impairment)::DOUBLE / nullif(npl_balance, 0) AS coverage_pct, npl_ratio_pct < 5 AS healthy
FROM (SELECT DISTINCT * FROM facility_snapshots WHERE outstanding IS NOT NULL)
GROUP BY business_date, deal_type
