-- Every link of a dictionary gene, paired with the current records of its article.
SELECT source, symbol, gene_id, pmid, record_id
FROM load_gene_dictionary JOIN all_links USING (gene_id) JOIN current_articles USING (pmid)
