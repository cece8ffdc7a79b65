WITH called AS (
    SELECT card_no, count(*) AS calls,
        count(*) FILTER (NOT regexp_full_match(dialed_number, '08[0-9]{9,11}')) AS misdialled
    FROM collection_calls
    WHERE card_no IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT 'never_called' AS finding, deal_reference AS loan_reference, 0::BIGINT AS calls
FROM loan_snapshots
WHERE mob = 1 AND acct_3dpd_max = 1 AND deal_reference NOT IN (SELECT card_no FROM called)
UNION ALL
SELECT 'unknown_loan', card_no, calls
FROM called
WHERE card_no NOT IN (SELECT deal_reference FROM loan_snapshots)
UNION ALL
SELECT 'excessive_calls', card_no, calls FROM called WHERE calls > 1000
UNION ALL
SELECT 'bad_number', card_no, misdialled FROM called WHERE misdialled > 0
