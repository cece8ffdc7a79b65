SELECT *, nullif(regexp_extract(deep_link, 'accountId=([0-9]+)', 1), '') AS linked_loan,
    notification_code = 'DL_Overdue_Reminder' AS is_overdue
FROM notifications
WHERE notification_code IN ('DL_Repayment_Reminder', 'DL_Overdue_Reminder')
