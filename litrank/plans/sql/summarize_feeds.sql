-- What each field of the four feeds holds.
WITH fields AS (
    SELECT 'gene_dictionary' AS feed, column_name AS field FROM (DESCRIBE gene_dictionary)
    UNION ALL SELECT 'gene_info', column_name FROM (DESCRIBE gene_info)
    UNION ALL SELECT 'curated_links', column_name FROM (DESCRIBE curated_links)
    UNION ALL SELECT 'mined_annotations', column_name FROM (DESCRIBE mined_annotations)
),
cells AS (
    SELECT 'gene_dictionary' AS feed, * FROM gene_dictionary UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'gene_info', * FROM gene_info UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL SELECT 'curated_links', * FROM curated_links UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mined_annotations', * FROM mined_annotations UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
)
SELECT feed, field,
    count(cells.field) AS n_rows,
    n_rows - count(nullif(cell, '')) AS n_null,
    coalesce(sum(length(cell)), 0)::BIGINT AS n_chars
FROM fields LEFT JOIN cells USING (feed, field)
GROUP BY feed, field
