-- How far the two sources' answers to each request agree.
WITH searches AS (
    SELECT {'request_id': search, 'source': source} AS search, keywords, genes, source AS type
    FROM (SELECT *, unnest(['EntrezGene', 'PubTator']) AS source FROM distinct_searches)
),
postings AS (SELECT * FROM build_index),
$search_steps,
compared AS (
    SELECT search.request_id AS request_id, geneName,
        max(max_rank) FILTER (search.source = 'EntrezGene') AS curated,
        max(max_rank) FILTER (search.source = 'PubTator') AS mined,
        count(*) FILTER (gn <= 10) AS n_first_pages
    FROM positions
    GROUP BY ALL
)
SELECT request_id,
    count(curated) AS n_curated,
    count(mined) AS n_mined,
    count(curated + mined) AS n_both,
    count(*) FILTER (n_first_pages = 2) AS n_top_both,
    avg(abs(curated - mined)) AS mean_gap
FROM (SELECT DISTINCT request_id FROM search_requests) LEFT JOIN compared USING (request_id)
GROUP BY request_id
