WITH ledgers AS (
    SELECT source_table, full_date, customer_id, count(*) AS accounts,
        coalesce(sum(total_balance), 0) AS balance,
        sum(total_balance) FILTER (account_category = 'TERM DEPOSIT') AS deposits
    FROM account_balances
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT full_date, customer_id, core.accounts AS core_accounts, core.balance AS core_balance,
    td.accounts AS td_accounts, td.balance AS td_balance,
    coalesce(core.balance, 0) - coalesce(td.balance, 0) AS balance_difference,
    coalesce(core.accounts, 0) - coalesce(td.accounts, 0) AS account_difference,
    coalesce(core.deposits, 0) - coalesce(td.balance, 0) AS term_deposit_gap,
    CASE WHEN td.accounts IS NULL THEN 'Only in Core table' WHEN core.accounts IS NULL THEN 'Only in TD table'
        ELSE 'In both tables' END AS table_presence
FROM (FROM ledgers WHERE source_table = 'CORE') core
FULL JOIN (FROM ledgers WHERE source_table = 'TD') td USING (full_date, customer_id)
