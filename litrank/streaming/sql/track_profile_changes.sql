-- The size and the score of every profile after the changes.
WITH searches AS (SELECT 1 AS search, 'cancer' AS keywords),
postings AS (SELECT * FROM refresh_index SEMI JOIN both_sources USING (source)),
counts AS (SELECT source, symbol, count(*) AS n_postings, sum(tf)::BIGINT AS dl FROM refresh_index GROUP BY ALL),
$search_steps
SELECT source, symbol, seq, n_chars, coalesce(n_postings, 0) AS n_postings, coalesce(dl, 0) AS dl, rank
FROM merge_profile_changes LEFT JOIN counts USING (source, symbol) LEFT JOIN scores USING (source, symbol)
