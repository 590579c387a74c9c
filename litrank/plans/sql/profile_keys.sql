-- Every symbol of the dictionary in both sources.
SELECT DISTINCT unnest(['EntrezGene', 'PubTator']) AS source, symbol FROM load_gene_dictionary
