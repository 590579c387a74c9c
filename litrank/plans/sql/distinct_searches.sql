-- Every logged request once.
SELECT DISTINCT request_id AS search, keywords, genes, type FROM search_requests
