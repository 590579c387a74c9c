-- The stored and the delivered links.
WITH items AS (
    SELECT 'EntrezGene' AS source, fields[2] AS gene, fields[3] AS article
    FROM parse_feed_lines WHERE feed = 'curated_links'
    UNION ALL
    SELECT 'PubTator', unnest(string_split(fields[3], ';')), fields[1]
    FROM parse_feed_lines WHERE feed = 'mined_annotations'
),
delivered AS (
    SELECT DISTINCT source, trim(gene, ' ')::BIGINT AS gene_id, trim(article, ' ')::BIGINT AS pmid, true AS is_delivered
    FROM items
    WHERE regexp_full_match(gene, ' *[0-9]{1,18} *') AND regexp_full_match(article, ' *[0-9]{1,18} *')
)
SELECT source, gene_id, pmid,
    CASE WHEN is_stored AND is_delivered THEN 'confirmed' WHEN is_stored THEN 'kept' ELSE 'added' END AS state
FROM (SELECT *, true AS is_stored FROM all_links) FULL JOIN delivered USING (source, gene_id, pmid)
