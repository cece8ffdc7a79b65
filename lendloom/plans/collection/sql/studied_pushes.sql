-- uses: collection_population, loan_pushes
SELECT deal_reference, cohort_month, notification_code, is_overdue, notification_status,
    (created_at::DATE - due_date)::INT AS day_offset
FROM collection_population p
JOIN loan_pushes n ON n.linked_loan = p.deal_reference AND n.customer_id = p.customer_id
WHERE created_at::DATE <= due_date + INTERVAL 1 MONTH
