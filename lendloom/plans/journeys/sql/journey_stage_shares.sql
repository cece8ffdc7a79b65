-- uses: loan_events
SELECT customer_id, count(*) AS total_events,
    100 * count_if(stage = 'entry') / total_events AS pct_entry,
    100 * count_if(stage = 'loan_hub') / total_events AS pct_loan_hub,
    100 * count_if(stage = 'landing') / total_events AS pct_landing,
    100 * count_if(stage = 'drawdown') / total_events AS pct_drawdown,
    100 * count_if(stage = 'confirmation') / total_events AS pct_confirmation,
    100 * count_if(stage = 'pii') / total_events AS pct_pii,
    100 * count_if(stage = 'agreement') / total_events AS pct_agreement,
    100 * count_if(stage = 'other') / total_events AS pct_other
FROM loan_events
GROUP BY customer_id
