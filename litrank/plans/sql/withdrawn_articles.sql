-- The current articles that a deletion notice names.
WITH notices AS (
    SELECT record_id, unnest(regexp_extract_all(xml, '<PMID[^>]*> *([0-9]{1,18}) *</PMID>', 1))::BIGINT AS pmid
    FROM citation_markup
    WHERE root = 'DeleteCitation'
)
SELECT pmid, count(DISTINCT notices.record_id) AS n_notices, count(DISTINCT symbol) AS n_symbols
FROM notices SEMI JOIN current_articles USING (pmid) LEFT JOIN gene_articles USING (pmid)
GROUP BY pmid
