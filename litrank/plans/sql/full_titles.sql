-- Whole titles, and whether the default extraction cuts them.
SELECT record_id, pmid, full_title, full_title IS DISTINCT FROM title AS is_cut FROM current_articles
