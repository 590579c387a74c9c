-- A search of the curated evidence only.
WITH searches AS (SELECT 1 AS search, 'Heart failure therapies' AS keywords, 'EntrezGene' AS type),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT * EXCLUDE (search) FROM results
