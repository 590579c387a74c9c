-- The text of every profile, in pieces of 1,000 articles.
WITH placed AS (
    SELECT source, symbol, text, row_number() OVER (PARTITION BY source, symbol ORDER BY pmid, text) AS place
    FROM gene_articles JOIN article_texts USING (record_id, pmid)
)
SELECT source, symbol,
    coalesce((place + 999) // 1000, 1)::INT AS piece,
    count(place)::INT AS n_articles,
    coalesce(string_agg(text, '' ORDER BY place), '') AS text
FROM profile_keys LEFT JOIN placed USING (source, symbol)
GROUP BY 1, 2, 3
