-- The current symbol behind each listed name.
WITH names AS (
    SELECT 1 AS way, symbol, symbol AS name FROM gene_dictionary
    UNION ALL
    SELECT 2, symbol, trim(unnest(string_split(replace(prev_symbol, '"', ''), '|')), ' ') FROM gene_dictionary
    UNION ALL
    SELECT 3, symbol, trim(unnest(string_split(replace(alias_symbol, '"', ''), '|')), ' ') FROM gene_dictionary
),
best AS (
    SELECT way, symbol AS candidate, lower(name) AS folded
    FROM names
    QUALIFY way = min(way) OVER (PARTITION BY lower(name))
)
SELECT request_id, lists.symbol AS entry,
    coalesce(['symbol', 'previous', 'alias'][min(way)], 'none') AS matched_by,
    count(DISTINCT candidate) AS n_candidates,
    CASE WHEN count(DISTINCT candidate) = 1 THEN min(candidate) END AS symbol
FROM parse_gene_lists AS lists LEFT JOIN best ON folded = lower(lists.symbol)
GROUP BY request_id, lists.symbol
