-- uses: eligible_offer_panel, loan_events
WITH steps AS (
    SELECT unnest(range(1, 8)) AS stage_number,
        unnest(['entry', 'loan_hub', 'landing', 'drawdown', 'confirmation', 'pii', 'agreement']) AS stage
), journeys AS (
    SELECT business_date, is_carry_over_offer, flag_takeup, list(stage_number) AS seen, max(stage_number) AS highest
    FROM eligible_offer_panel p
    LEFT JOIN (loan_events JOIN steps USING (stage)) e
        ON e.customer_id = p.customer_id
        AND event_time::DATE BETWEEN created_date AND coalesce(start_date, expires_date)
    GROUP BY business_date, is_carry_over_offer, flag_takeup, p.customer_id
)
SELECT business_date, is_carry_over_offer, flag_takeup, stage_number, stage, count(*) AS offers,
    count(*) FILTER (list_contains(seen, stage_number)) AS visited,
    count(*) FILTER (highest >= stage_number) AS reached, count(*) FILTER (highest = stage_number) AS stopped,
    if(stage_number < 7, 100 * stopped / nullif(reached, 0), NULL) AS drop_off_pct
FROM journeys, steps
GROUP BY business_date, is_carry_over_offer, flag_takeup, stage_number, stage
