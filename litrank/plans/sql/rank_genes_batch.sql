-- The results of all requests.
WITH searches AS (SELECT * FROM distinct_searches),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT search AS request_id, * EXCLUDE (search) FROM results
