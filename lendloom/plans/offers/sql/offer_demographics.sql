-- uses: offer_base_snapshot
SELECT business_date, loan_offer_id, customer_id, product_code, (2025 - year(date_of_birth))::INT AS age,
    CASE
        WHEN age IS NULL THEN 'Unknown'
        WHEN age < 21 THEN '<21'
        WHEN age > 50 THEN '>50'
        ELSE concat((age - 1) // 5 * 5 + 1, '-', (age - 1) // 5 * 5 + 5)
    END AS age_tier
FROM offer_base_snapshot
JOIN customer_snapshots USING (business_date, customer_id)
