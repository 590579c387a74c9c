-- The article table without superseded versions.
SELECT record_id, pmid, version, title, abstract_xml FROM current_articles
