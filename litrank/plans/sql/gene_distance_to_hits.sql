-- Each gene's distance to the first page of the main search, one layer of the network at a time.
WITH RECURSIVE edges AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS neighbour FROM gene_cocitation
),
starts AS (SELECT DISTINCT geneName AS nearest, gn FROM rank_genes WHERE gn <= 10),
reached (symbol, hops, gn) USING KEY (symbol) AS (
    SELECT nearest, 0, gn FROM starts
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(gn)
    FROM reached JOIN edges USING (symbol)
    WHERE neighbour NOT IN (SELECT symbol FROM recurring.reached)
    GROUP BY neighbour
)
SELECT symbol, hops, nearest
FROM (SELECT DISTINCT symbol FROM gene_articles) LEFT JOIN reached USING (symbol) LEFT JOIN starts USING (gn)
