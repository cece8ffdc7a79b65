SELECT full_date, account_type, deposit.business_stream, customer_source, count(*) AS total_accounts,
    sum(total_balance) AS total_balance, avg(deposit.interest_rate) AS avg_interest_rate,
    avg(deposit.tenor) AS avg_tenor_months,
    avg(if(deposit.automatic_rollover = 'ARO', 100, 0)) AS rollover_rate_pct,
    avg(if(deposit.is_early_redemption, 100, 0)) AS early_redemption_rate_pct
FROM account_balances
WHERE source_table = 'TD' AND total_balance > 0
GROUP BY ALL
