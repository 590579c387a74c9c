-- Whether each request found genes, and if not, why.
WITH words AS (
    SELECT request_id, count(DISTINCT lemma) AS lemmas, count(*) FILTER (term IS NULL) AS unknown
    FROM expand_keywords
    GROUP BY ALL
),
found AS (SELECT request_id, count(DISTINCT geneName) AS found FROM rank_genes_batch GROUP BY ALL)
SELECT request_id,
    coalesce(lemmas, 0) AS n_lemmas,
    coalesce(unknown, 0) AS n_unknown_lemmas,
    coalesce(found, 0) AS n_genes,
    CASE
        WHEN n_lemmas = 0 THEN 'no_keywords'
        WHEN n_unknown_lemmas = n_lemmas THEN 'unknown_words'
        WHEN n_genes = 0 THEN 'filtered_out'
        ELSE 'answered'
    END AS outcome
FROM (SELECT DISTINCT request_id FROM search_requests)
LEFT JOIN words USING (request_id)
LEFT JOIN found USING (request_id)
