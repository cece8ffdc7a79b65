WITH RECURSIVE tokens AS (
    SELECT customer_id, 'id' AS kind, id_number AS token FROM customer_snapshots
    WHERE replace(id_number, '0', '') <> ''
    UNION
    SELECT customer_id, 'phone', phone_number FROM customer_snapshots
    WHERE regexp_full_match(phone_number, '08[0-9]{9,11}')
), reachable AS (
    SELECT customer_id, customer_id AS member FROM customer_snapshots
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN tokens a ON a.customer_id = r.member
    JOIN tokens b ON b.kind = a.kind AND b.token = a.token
)
SELECT customer_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reachable
GROUP BY ALL
