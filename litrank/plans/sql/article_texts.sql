-- The flat abstract and searchable text of each current article.
SELECT record_id, pmid, abstract, text FROM current_articles
