-- The main search.
WITH searches AS (SELECT 1 AS search, 'cancer' AS keywords),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT * EXCLUDE (search) FROM results
