-- uses: unpacked_keys
SELECT *
FROM unpacked_keys
WHERE regexp_full_match(feed, '(new|carry)_(sept|oct|nov)')
    OR (feed IN ('new_dev', 'carry_dev') AND split_tagging IN ('train', 'test'))
    OR (feed IN ('new_oot', 'carry_oot') AND split_tagging = 'oot')
