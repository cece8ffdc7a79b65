SELECT account_number, customer_id, currency_code, if(currency_code = 'IDR', 1, rate) AS exchange_rate,
    if(currency_code = 'IDR', total_balance, foreign_balance::DECIMAL(20, 2) * rate) AS balance_idr
FROM account_balances
LEFT JOIN (
    SELECT DISTINCT ON (foreign_currency) foreign_currency AS currency_code, exchange_rate AS rate
    FROM bank_transactions
    WHERE exchange_rate > 1000 AND transaction_datetime >= DATE '2025-08-01'
    ORDER BY transaction_datetime DESC, transaction_id DESC
) USING (currency_code)
WHERE full_date = DATE '2025-08-31' AND source_table = 'CORE'
