-- uses: eligible_offer_panel, loan_events
SELECT business_date, p.customer_id, created_date, start_date,
    count(*) FILTER (stage = 'entry') AS total_entry,
    count(*) FILTER (stage = 'loan_hub') AS total_loan_hub,
    count(*) FILTER (stage = 'landing') AS total_landing,
    count(*) FILTER (stage = 'drawdown') AS total_drawdown,
    count(*) FILTER (stage = 'confirmation') AS total_confirmation,
    count(*) FILTER (stage = 'pii') AS total_pii,
    count(*) FILTER (stage = 'agreement') AS total_agreement,
    max(event_time) FILTER (stage = 'entry') AS latest_entry,
    max(event_time) FILTER (stage = 'loan_hub') AS latest_loan_hub,
    max(event_time) FILTER (stage = 'landing') AS latest_landing,
    max(event_time) FILTER (stage = 'drawdown') AS latest_drawdown,
    max(event_time) FILTER (stage = 'confirmation') AS latest_confirmation,
    max(event_time) FILTER (stage = 'pii') AS latest_pii,
    max(event_time) FILTER (stage = 'agreement') AS latest_agreement,
    (latest_agreement::DATE - created_date)::INT AS diff_agree_created,
    (latest_agreement::DATE - latest_entry::DATE)::INT AS diff_agree_entry,
    (latest_agreement::DATE - latest_loan_hub::DATE)::INT AS diff_agree_loan_hub,
    (latest_agreement::DATE - latest_landing::DATE)::INT AS diff_agree_landing,
    (latest_agreement::DATE - latest_drawdown::DATE)::INT AS diff_agree_drawdown,
    (latest_agreement::DATE - latest_confirmation::DATE)::INT AS diff_agree_confirmation,
    (latest_agreement::DATE - latest_pii::DATE)::INT AS diff_agree_pii
FROM eligible_offer_panel p
LEFT JOIN loan_events e
    ON e.customer_id = p.customer_id AND e.event_time::DATE BETWEEN p.created_date AND p.start_date
WHERE flag_takeup = 1
GROUP BY business_date, p.customer_id, created_date, start_date
