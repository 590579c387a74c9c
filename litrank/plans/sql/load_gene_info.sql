-- Distinct gene ids and descriptions of all species.
SELECT DISTINCT trim(gene_id, ' ')::BIGINT AS gene_id, nullif(description, '') AS description
FROM gene_info
WHERE regexp_full_match(gene_id, ' *[0-9]{1,18} *')
