-- The main search before and after the profile changes.
WITH searches AS (
    SELECT moment AS search, moment AS collection, 'cancer' AS keywords FROM unnest([1, 2]) AS moments(moment)
),
postings AS (
    SELECT 1 AS collection, * FROM build_index
    UNION ALL
    SELECT 2, * FROM refresh_index SEMI JOIN both_sources USING (source)
),
$search_steps
SELECT geneName AS symbol,
    max(gn) FILTER (search = 1) AS gn_before,
    max(max_rank) FILTER (search = 1) AS rank_before,
    max(gn) FILTER (search = 2) AS gn_after,
    max(max_rank) FILTER (search = 2) AS rank_after
FROM positions
GROUP BY geneName
