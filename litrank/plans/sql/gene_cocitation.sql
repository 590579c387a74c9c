-- The pairs of genes that share at least two articles.
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n_articles FROM (SELECT DISTINCT symbol, pmid FROM gene_articles)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
    count(*) AS n_shared,
    a.n_articles + b.n_articles - n_shared AS n_either,
    n_shared / n_either AS jaccard
FROM mentions AS a JOIN mentions AS b ON a.pmid = b.pmid AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.n_articles, b.n_articles
HAVING n_shared >= 2
