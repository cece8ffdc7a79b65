-- uses: unpacked_keys
SELECT feed,
    CASE WHEN primary_key IS NULL THEN 'no key' WHEN len(pieces) < 3 THEN 'too few pieces'
        WHEN pieces[1] = '' THEN 'no customer' ELSE 'unreadable period' END AS reason,
    count(*) AS score_rows
FROM unpacked_keys
WHERE pieces[1] = '' OR period IS NULL
GROUP BY ALL
