-- Distinct curated links.
SELECT DISTINCT 'EntrezGene' AS source, trim(gene_id, ' ')::BIGINT AS gene_id, trim(pubmed_id, ' ')::BIGINT AS pmid
FROM curated_links
WHERE regexp_full_match(gene_id, ' *[0-9]{1,18} *') AND regexp_full_match(pubmed_id, ' *[0-9]{1,18} *')
