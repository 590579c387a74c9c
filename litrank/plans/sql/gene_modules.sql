-- The connected sets of genes that share a twentieth of their articles.
WITH RECURSIVE ties AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS neighbour
    FROM gene_cocitation
    WHERE 20 * n_shared >= n_either
),
reached AS (
    SELECT DISTINCT symbol, symbol AS origin FROM gene_articles
    UNION
    SELECT neighbour, origin FROM reached JOIN ties USING (symbol) WHERE origin < neighbour
)
SELECT symbol, min(origin) AS module, count(*) OVER (PARTITION BY min(origin)) AS module_size
FROM reached
GROUP BY symbol
