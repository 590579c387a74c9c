-- The three articles that best support each ranked gene.
WITH searches AS (SELECT 1 AS search, 'heart failure' AS keywords),
postings AS (SELECT * FROM build_index),
$search_steps,
matched AS (
    SELECT pmid, count(DISTINCT lemma)::INT AS n_lemmas, sum(tf)::BIGINT AS n_matches
    FROM article_term_counts JOIN lemmas USING (term) SEMI JOIN weights USING (lemma)
    GROUP BY ALL
)
SELECT symbol, source,
    row_number() OVER (PARTITION BY symbol, source ORDER BY n_lemmas DESC, n_matches DESC, pmid DESC)::INT AS place,
    pmid, n_lemmas, n_matches
FROM (SELECT DISTINCT symbol, source, pmid FROM gene_articles)
JOIN matched USING (pmid)
SEMI JOIN results ON geneName = symbol AND sourcetype = source
QUALIFY place <= 3
