-- The mean quality of the rankings under nine settings.
WITH grid AS (
    SELECT (i + 1)::INT AS setting, [6e-1, 12e-1, 2e0][i // 3 + 1] AS k1, [25e-2, 75e-2, 1e0][i % 3 + 1] AS b
    FROM range(9) AS numbers(i)
),
searches AS (
    SELECT {'request_id': search, 'setting': setting} AS search, keywords, genes, type, k1, b
    FROM (SELECT *, unnest(range(1, 10)) AS setting FROM distinct_searches) JOIN grid USING (setting)
),
postings AS (SELECT * FROM build_index),
$search_steps,
totals AS (
    SELECT search.setting AS tried, sum(grade / log2(gn + 1) / ideal) AS total
    FROM positions JOIN relevant_genes ON request_id = search.request_id AND symbol = geneName
    WHERE gn <= 10
    GROUP BY ALL
),
means AS (
    SELECT setting, k1, b, n_requests, coalesce(total, 0) / nullif(n_requests, 0) AS mean_ndcg10
    FROM (SELECT *, (SELECT count(DISTINCT request_id) FROM relevant_genes) AS n_requests FROM grid)
    LEFT JOIN totals ON tried = setting
)
SELECT *, row_number() OVER (ORDER BY round(mean_ndcg10, 9) DESC, setting) = 1 AS is_best FROM means
