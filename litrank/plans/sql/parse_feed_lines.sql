-- The status and fields of every raw line.
WITH split AS (
    SELECT line_id, feed, line_no,
        string_split(regexp_replace(line, '\r$', ''), chr(9)) AS items,
        CASE feed
            WHEN 'gene_dictionary' THEN 49
            WHEN 'gene_info' THEN 16
            WHEN 'curated_links' THEN 3
            WHEN 'mined_annotations' THEN 5
        END AS width
    FROM feed_lines
)
SELECT line_id, feed,
    CASE
        WHEN width IS NULL THEN 'unknown_feed'
        WHEN line_no = 1 AND feed <> 'mined_annotations' THEN 'header'
        WHEN items = [''] THEN 'empty'
        WHEN len(items) <> width THEN 'wrong_width'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN list_transform(items, lambda item: nullif(item, '')) END AS fields
FROM split
