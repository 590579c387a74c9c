-- The number of articles and of terms in every profile.
SELECT source, symbol, coalesce(n_articles, 0) AS n_articles, coalesce(dl, 0)::BIGINT AS dl
FROM profile_keys
LEFT JOIN (SELECT source, symbol, count(*) AS n_articles FROM gene_articles GROUP BY ALL) USING (source, symbol)
LEFT JOIN (SELECT source, symbol, sum(tf) AS dl FROM build_index GROUP BY ALL) USING (source, symbol)
