-- Each gene's distinct mined articles.
SELECT gene_id, count(*) AS n_articles FROM load_mined_links GROUP BY ALL
