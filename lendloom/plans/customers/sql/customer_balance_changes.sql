SELECT c.business_date, c.customer_id, c.total_balance,
    (c.business_date - c.customer_start_date)::INT AS days_since_onboarding,
    p.business_date AS previous_date, p.total_balance AS previous_balance,
    c.total_balance::DECIMAL(38, 2) - p.total_balance AS balance_change
FROM customer_snapshots c
ASOF LEFT JOIN customer_snapshots p ON p.customer_id = c.customer_id AND p.business_date < c.business_date
