SELECT customer_id, event_time,
    texts[list_position(keys, 'application_id')] AS application_id,
    texts[list_position(keys, 'partner_id')] AS partner_id,
    texts[list_position(keys, 'product_code')] AS product_code,
    texts[list_position(keys, 'status')] AS status
FROM (
    SELECT *, [p.key FOR p IN event_props] AS keys, [p.value.string_value FOR p IN event_props] AS texts
    FROM app_events
    WHERE event_name = 'loan_application'
)
