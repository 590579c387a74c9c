-- How many links of each source lack their gene or their article.
WITH checked AS (
    SELECT source, pmid,
        gene_id IN (SELECT gene_id FROM load_gene_dictionary) AS has_gene,
        pmid IN (SELECT pmid FROM current_articles) AS has_article
    FROM all_links
)
SELECT source,
    count(pmid) AS n_links,
    count(*) FILTER (has_gene AND has_article) AS n_usable,
    count(*) FILTER (NOT has_gene AND has_article) AS n_unknown_gene,
    count(*) FILTER (has_gene AND NOT has_article) AS n_missing_article,
    count(*) FILTER (NOT has_gene AND NOT has_article) AS n_neither
FROM both_sources LEFT JOIN checked USING (source)
GROUP BY source
