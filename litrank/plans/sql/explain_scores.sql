-- Each keyword's points in the scores of the first page.
WITH searches AS (SELECT * FROM distinct_searches),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT search AS request_id, symbol, source, lemma, qtf, coalesce(tf, 0) AS tf, df,
    coalesce(1000 * share / weights.ceiling::DOUBLE, 0) AS points
FROM (SELECT DISTINCT search, geneName AS symbol, sourcetype AS source FROM results WHERE gn <= 10)
JOIN weights USING (search, source)
LEFT JOIN shares USING (search, source, symbol, lemma)
