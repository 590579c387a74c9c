-- Each gene's articles by year.
WITH yearly AS (
    SELECT symbol, year, count(DISTINCT pmid) AS n_articles
    FROM gene_articles JOIN (SELECT pmid, min(year) AS year FROM current_articles GROUP BY ALL) USING (pmid)
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_articles) OVER (PARTITION BY symbol ORDER BY year)::BIGINT AS n_cumulative FROM yearly
