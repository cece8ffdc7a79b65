-- uses: flagged_contacts
SELECT channel, isodow(activity_date)::INT AS iso_weekday, count(DISTINCT activity_date) AS active_days,
    count(*) AS activities, activities / active_days AS activities_per_day,
    avg(if(is_active, 100, 0)) AS active_number_pct, avg(if(was_answered, 100, 0)) AS answered_pct,
    avg(if(was_answered AND coalesce(person_contacted, 'RPC') = 'RPC', 100, 0)) AS rpc_pct,
    avg(if(was_answered AND person_contacted = 'TPC', 100, 0)) AS tpc_pct, avg(if(promised, 100, 0)) AS ptp_pct
FROM flagged_contacts
WHERE activity_date IS NOT NULL
GROUP BY channel, iso_weekday
