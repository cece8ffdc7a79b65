-- uses: loan_events
WITH timed AS (
    SELECT *, coalesce(epoch(lead(event_time) OVER in_session - event_time), 0) AS lasts
    FROM loan_events
    WHERE session_id IS NOT NULL AND stage <> 'other'
    WINDOW in_session AS (
        PARTITION BY customer_id, session_id
        ORDER BY event_time,
            list_position(['entry', 'loan_hub', 'landing', 'drawdown', 'confirmation', 'pii', 'agreement'], stage)
    )
)
SELECT customer_id, session_id, row_number() OVER of_customer AS session_number, min(event_time) AS started_at,
    max(event_time) AS ended_at, count(*) AS events,
    sum(if(stage = 'entry', lasts, 0)) AS seconds_entry,
    sum(if(stage = 'loan_hub', lasts, 0)) AS seconds_loan_hub,
    sum(if(stage = 'landing', lasts, 0)) AS seconds_landing,
    sum(if(stage = 'drawdown', lasts, 0)) AS seconds_drawdown,
    sum(if(stage = 'confirmation', lasts, 0)) AS seconds_confirmation,
    sum(if(stage = 'pii', lasts, 0)) AS seconds_pii,
    sum(if(stage = 'agreement', lasts, 0)) AS seconds_agreement,
    epoch(min(event_time) - lag(max(event_time)) OVER of_customer) AS seconds_away
FROM timed
GROUP BY customer_id, session_id
WINDOW of_customer AS (PARTITION BY customer_id ORDER BY min(event_time), session_id)
