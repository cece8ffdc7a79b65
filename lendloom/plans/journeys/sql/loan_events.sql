SELECT customer_id, session_id, event_time, event_name,
    CASE
        WHEN contains(event_name, '_DL_entry_') THEN 'entry'
        WHEN regexp_matches(event_name, '_DL_(inquiry|hub)_') THEN 'loan_hub'
        WHEN contains(event_name, '_DL_draw_landing') THEN 'landing'
        WHEN contains(event_name, '_DL_draw_drawdown') THEN 'drawdown'
        WHEN contains(event_name, '_DL_draw_confirm') THEN 'confirmation'
        WHEN contains(event_name, '_DL_draw_pii') THEN 'pii'
        WHEN contains(event_name, '_DL_draw_agreement') THEN 'agreement'
        ELSE 'other'
    END AS stage
FROM app_events
WHERE customer_id IS NOT NULL AND contains(event_name, 'DL')
