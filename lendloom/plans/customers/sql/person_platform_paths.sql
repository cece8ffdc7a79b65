-- uses: identified_persons
SELECT path, platform_count, count(*) AS persons, 100 * persons / sum(persons) OVER () AS share_pct,
    avg(balance) AS avg_relationship_value, avg(days) AS avg_journey_days
FROM identified_persons
GROUP BY path, platform_count
