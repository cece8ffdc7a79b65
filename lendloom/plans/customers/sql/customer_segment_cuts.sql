SELECT business_date, cut, segment, customer_risk_status, balance_tier_description, count(*) AS customers
FROM (
    SELECT *, unnest(['source', 'province', 'compliance']) AS cut, unnest([
        customer_source, coalesce(province, 'Missing Province'),
        if(is_on_pep, 'PEP', if(is_on_tbl, 'Terrorist List', if(is_on_bbl, 'Bank Blacklist', 'Clean')))
    ]) AS segment
    FROM customer_snapshots
    WHERE customer_status = 'ACTIVE'
)
GROUP BY ALL
