-- Distinct symbols and gene ids of the dictionary.
SELECT DISTINCT symbol, trim(entrez_id, ' ')::BIGINT AS gene_id
FROM gene_dictionary
WHERE regexp_full_match(entrez_id, ' *[0-9]{1,18} *')
