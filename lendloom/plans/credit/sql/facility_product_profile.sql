SELECT facility_type, deal_type, count(*) AS facilities, count(DISTINCT cif) AS customers,
    count(*) FILTER (outstanding < 0) AS drawn_facilities, avg(plafond) AS avg_limit,
    avg(-outstanding) AS avg_outstanding, min(start_date) AS earliest_start, max(start_date) AS latest_start,
    avg(maturity_date - start_date) AS avg_tenor_days, avg_tenor_days / 30 AS avg_tenor_months
FROM (SELECT DISTINCT * FROM facility_snapshots QUALIFY business_date = max(business_date) OVER ())
GROUP BY facility_type, deal_type
