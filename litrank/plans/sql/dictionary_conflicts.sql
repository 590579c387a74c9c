-- Ambiguous symbols and ids.
SELECT symbol, gene_id,
    count(*) OVER (PARTITION BY symbol) AS n_ids,
    count(*) OVER (PARTITION BY gene_id) AS n_symbols,
    count(DISTINCT symbol) OVER (PARTITION BY lower(symbol)) AS n_spellings,
    coalesce(described, 0) AS n_descriptions
FROM load_gene_dictionary
LEFT JOIN (SELECT gene_id, count(*) AS described FROM load_gene_info GROUP BY ALL) USING (gene_id)
QUALIFY greatest(n_ids, n_symbols, n_spellings, n_descriptions) > 1
