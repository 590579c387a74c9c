-- The main search without the articles that a source ties to more than 25 genes.
WITH searches AS (SELECT 1 AS search, 'cancer' AS keywords),
bulk AS (SELECT source, pmid FROM all_links GROUP BY ALL HAVING count(*) > 25),
postings AS (
    SELECT source, symbol, term, tf
    FROM gene_articles ANTI JOIN bulk USING (source, pmid) JOIN record_term_counts USING (record_id)
),
$search_steps
SELECT * EXCLUDE (search) FROM results
