WITH entries AS (
    SELECT customer_id, total_balance AS amount, NULL::TIMESTAMP AS booked_at
    FROM account_balances
    WHERE full_date = DATE '2024-10-31' AND source_table = 'CORE'
    UNION ALL
    SELECT customer_id, if(debit_credit_flag = 'DEBIT', -transaction_amount, transaction_amount),
        transaction_datetime
    FROM bank_transactions
    WHERE transaction_datetime >= DATE '2024-11-01' AND transaction_status = 'SUCCEED'
        AND debit_credit_flag IN ('CREDIT', 'DEBIT')
)
SELECT customer_id, coalesce(sum(amount) FILTER (booked_at IS NULL), 0) AS opening_balance,
    coalesce(sum(amount), 0) AS current_balance, count(booked_at) AS applied, max(booked_at) AS last_updated
FROM entries
WHERE customer_id IS NOT NULL
GROUP BY ALL
