-- Distinct mined links, one per listed gene.
SELECT DISTINCT 'PubTator' AS source, trim(item, ' ')::BIGINT AS gene_id, trim(pmid, ' ')::BIGINT AS pmid
FROM (SELECT pmid, unnest(string_split(concept_id, ';')) AS item FROM mined_annotations)
WHERE regexp_full_match(item, ' *[0-9]{1,18} *') AND regexp_full_match(pmid, ' *[0-9]{1,18} *')
