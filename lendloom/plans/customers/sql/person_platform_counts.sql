-- uses: identified_persons
SELECT platform_count, count(*) AS persons, sum(records)::BIGINT AS customer_records,
    avg(records) AS records_per_person, 100 * persons / sum(persons) OVER () AS share_pct
FROM identified_persons
GROUP BY platform_count
