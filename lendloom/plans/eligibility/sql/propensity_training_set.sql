-- uses: eligible_offer_panel
WITH offers AS (
    SELECT p.business_date, p.customer_id, c.business_date AS feature_date, p.flag_takeup, c.gender,
        c.occupation, (year(c.business_date) - year(c.date_of_birth))::INT AS age
    FROM eligible_offer_panel p
    JOIN customer_snapshots c
        ON c.customer_id = p.customer_id AND c.business_date = last_day(p.business_date - INTERVAL 1 MONTH)
    WHERE p.is_carry_over_offer = 0
), monthly AS (
    SELECT customer_id, full_date, sum(total_balance) AS balance
    FROM account_balances
    WHERE source_table = 'CORE' AND account_type = 'Main Account' AND full_date = last_day(full_date)
    GROUP BY ALL
), balances AS (
    SELECT business_date, customer_id, avg(balance) AS balance_avg_3m, stddev_samp(balance) AS balance_stdev_3m,
        (max(balance) FILTER (full_date = feature_date))::DOUBLE / nullif(avg(balance), 0) AS balance_ratio
    FROM offers
    JOIN monthly USING (customer_id)
    WHERE date_diff('month', full_date, feature_date) BETWEEN 0 AND 2
    GROUP BY ALL
), bills AS (
    SELECT business_date, customer_id, count(*) AS bills,
        min(feature_date - transaction_datetime::DATE)::INT AS days_since_bill
    FROM offers
    JOIN bank_transactions USING (customer_id)
    WHERE transaction_status = 'SUCCEED' AND transaction_category = 'BILL'
        AND date_diff('month', transaction_datetime::DATE, feature_date) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT offers.*, balance_avg_3m, balance_stdev_3m, balance_ratio, coalesce(bills, 0) AS bill_count_3m,
    days_since_bill
FROM offers
LEFT JOIN balances USING (business_date, customer_id)
LEFT JOIN bills USING (business_date, customer_id)
