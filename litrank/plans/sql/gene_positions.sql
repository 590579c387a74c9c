-- The figures that number each request's genes.
WITH searches AS (SELECT * FROM distinct_searches),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT search AS request_id, geneName AS symbol, n_hits, max_rank, avg_rank, gn FROM positions
