SELECT c.customer_id, c.customer_source, c.customer_status, held.*, moved.*
FROM customer_snapshots c, LATERAL (
    SELECT count(*) FILTER (source_table = 'CORE') AS total_accounts,
        count(*) FILTER (source_table = 'CORE' AND currency_code = 'USD') AS usd_accounts,
        coalesce(sum(b.total_balance) FILTER (source_table = 'CORE'), 0) AS total_balance_idr,
        count(*) FILTER (source_table = 'TD') AS td_count,
        coalesce(sum(b.total_balance) FILTER (source_table = 'TD'), 0) AS td_balance,
        avg(deposit.interest_rate) FILTER (source_table = 'TD') AS avg_td_rate
    FROM account_balances b
    WHERE b.customer_id = c.customer_id AND b.full_date = c.business_date
) held, LATERAL (
    SELECT count(*) AS transaction_count,
        coalesce(sum(transaction_amount) FILTER (debit_credit_flag = 'DEBIT'), 0) AS total_debits,
        coalesce(sum(transaction_amount) FILTER (debit_credit_flag = 'CREDIT'), 0) AS total_credits
    FROM bank_transactions t
    WHERE t.customer_id = c.customer_id
) moved
WHERE c.business_date = DATE '2025-08-31'
