-- The current articles at the end of the stream.
SELECT record_id, pmid, version, title FROM current_articles
