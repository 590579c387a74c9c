-- The descriptions after the delivery.
WITH delivered AS (
    SELECT trim(fields[2], ' ')::BIGINT AS gene_id, fields[9] AS description
    FROM parse_feed_lines
    WHERE feed = 'gene_info' AND regexp_full_match(fields[2], ' *[0-9]{1,18} *')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY gene_id)
),
stored AS (SELECT gene_id, list(description) AS descriptions FROM load_gene_info GROUP BY ALL)
SELECT gene_id, description, 'kept' AS state FROM load_gene_info ANTI JOIN delivered USING (gene_id)
UNION ALL
SELECT gene_id, description,
    CASE
        WHEN descriptions IS NULL THEN 'inserted'
        WHEN len(descriptions) = 1 AND descriptions[1] IS NOT DISTINCT FROM description THEN 'unchanged'
        ELSE 'updated'
    END
FROM delivered LEFT JOIN stored USING (gene_id)
