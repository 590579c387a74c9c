-- The ten terms of each profile with the highest TF-IDF weight.
WITH weighted AS (
    SELECT source, symbol, term, tf, tf * ln(n / df) AS weight
    FROM build_index
    JOIN (SELECT source, count(DISTINCT symbol) AS n FROM build_index GROUP BY ALL) USING (source)
    JOIN (SELECT source, term, count(*) AS df FROM build_index GROUP BY ALL) USING (source, term)
)
SELECT source, symbol,
    row_number() OVER (PARTITION BY source, symbol ORDER BY round(weight, 6) DESC, term)::INT AS place,
    term, tf, weight
FROM weighted
QUALIFY place <= 10
