-- The feed ids that can't become numbers.
WITH ids AS (
    SELECT 'gene_dictionary' AS feed, 'entrez_id' AS field, entrez_id AS id FROM gene_dictionary
    UNION ALL SELECT 'gene_info', 'gene_id', gene_id FROM gene_info
    UNION ALL SELECT 'curated_links', 'gene_id', gene_id FROM curated_links
    UNION ALL SELECT 'curated_links', 'pubmed_id', pubmed_id FROM curated_links
    UNION ALL SELECT 'mined_annotations', 'pmid', pmid FROM mined_annotations
    UNION ALL
    SELECT 'mined_annotations', 'concept_id', unnest(string_split(coalesce(concept_id, ''), ';')) FROM mined_annotations
)
SELECT feed, field, bad_value,
    CASE WHEN bad_value = '' THEN 'missing' ELSE 'not_a_number' END AS reason,
    count(*) AS n_values
FROM (SELECT *, trim(coalesce(id, ''), ' ') AS bad_value FROM ids)
WHERE NOT regexp_full_match(bad_value, '[0-9]{1,18}')
GROUP BY ALL
