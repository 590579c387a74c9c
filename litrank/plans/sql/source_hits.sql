-- All hits of every request, the weaker ones too.
WITH searches AS (SELECT * FROM distinct_searches),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT search AS request_id, * EXCLUDE (search),
    rank() OVER (PARTITION BY search, geneName ORDER BY rank DESC)::INT AS group_order
FROM hits
