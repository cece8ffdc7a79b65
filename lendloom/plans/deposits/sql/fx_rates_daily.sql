SELECT foreign_currency AS currency, transaction_datetime::DATE AS rate_date, count(*) AS transaction_count,
    avg(exchange_rate) AS avg_rate, min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM bank_transactions
WHERE foreign_currency IS NOT NULL AND exchange_rate BETWEEN 1000 AND 20000
GROUP BY ALL
