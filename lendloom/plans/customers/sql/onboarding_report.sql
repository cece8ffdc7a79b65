-- uses: customer_holdings
SELECT business_date, customer_source, count(*) AS customers, count(DISTINCT id_number) AS persons,
    100 * customers / sum(customers) OVER (PARTITION BY business_date) AS share_pct,
    count(*) FILTER (business_unit = 'Funding') AS funding_customers,
    count(*) FILTER (business_unit = 'Lending') AS lending_customers,
    string_agg(DISTINCT partner_name, ', ' ORDER BY partner_name) AS partner_list,
    min(customer_start_date) AS earliest_onboarding, max(customer_start_date) AS latest_onboarding,
    count(accounts) AS customers_with_balance
FROM customer_holdings
WHERE is_newcomer AND customer_status = 'ACTIVE'
GROUP BY business_date, customer_source
