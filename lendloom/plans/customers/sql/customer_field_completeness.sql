WITH counted AS (
    SELECT business_date, count(*) AS total_records, count(COLUMNS([
        'customer_id', 'id_number', 'full_name', 'date_of_birth', 'gender', 'occupation', 'province',
        'phone_number', 'partner_name', 'customer_risk_status', 'total_balance', 'balance_tier_description'
    ]))
    FROM customer_snapshots
    WHERE customer_status = 'ACTIVE'
    GROUP BY business_date
)
SELECT business_date, field_name, total_records, non_null_records,
    (20000 * non_null_records // total_records + 1) // 2 / 100 AS completeness_pct
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (business_date, total_records))
    INTO NAME field_name VALUE non_null_records
)
