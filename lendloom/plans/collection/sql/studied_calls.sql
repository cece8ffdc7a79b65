-- uses: collection_population, dated_calls
SELECT p.*, c.*, (call_day - due_date)::INT AS day_offset,
    call_day <= due_date + INTERVAL 1 MONTH AS in_first_month
FROM collection_population p
JOIN dated_calls c ON card_no = deal_reference AND call_day IS NOT NULL
