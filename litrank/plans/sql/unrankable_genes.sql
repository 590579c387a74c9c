-- The dictionary genes that no search can return, and why.
SELECT * FROM (
    SELECT DISTINCT symbol, CASE
        WHEN symbol NOT IN (SELECT symbol FROM load_gene_dictionary) THEN 'no_id'
        WHEN symbol NOT IN (SELECT symbol FROM load_gene_dictionary JOIN load_gene_info USING (gene_id))
            THEN 'no_description'
        WHEN symbol NOT IN (SELECT symbol FROM load_gene_dictionary JOIN all_links USING (gene_id)) THEN 'no_links'
        WHEN symbol NOT IN (SELECT symbol FROM gene_articles) THEN 'no_articles'
        WHEN symbol NOT IN (SELECT symbol FROM build_index) THEN 'no_terms'
    END AS reason
    FROM gene_dictionary
)
WHERE reason IS NOT NULL
