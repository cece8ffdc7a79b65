-- uses: unpacked_scores
SELECT pieces[1] AS customer_id, pieces[2] AS appid, period, if(is_new, 'new', 'carry over') AS source,
    CASE WHEN delivery IN ('dev', 'oot') THEN if(is_new, 'iter5', 'iter6')
        ELSE if(is_new, 'iter7_', 'iter8_') || delivery END AS model_iteration,
    if(delivery IN ('dev', 'oot'), split_tagging, 'production') AS split_tagging,
    flag_takeup, scores AS propensity_score,
    CASE WHEN scores_bin IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN scores_bin::INT END AS propensity_score_bin
FROM unpacked_scores
WHERE pieces[1] <> '' AND period IS NOT NULL
