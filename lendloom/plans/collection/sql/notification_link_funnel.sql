-- uses: studied_pushes
SELECT notification_code, count(*) AS sent, count(linked_loan) AS with_loan_id,
    count(p.deal_reference) AS on_studied_loan, count(*) FILTER (p.customer_id = n.customer_id) AS to_its_borrower,
    (SELECT count(*) FROM studied_pushes s WHERE s.notification_code = n.notification_code) AS counted
FROM loan_pushes n
LEFT JOIN collection_population p ON p.deal_reference = n.linked_loan
GROUP BY notification_code
