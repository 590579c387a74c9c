-- The postings of all profiles.
SELECT source, symbol, term, sum(tf)::BIGINT AS tf
FROM gene_articles JOIN record_term_counts USING (record_id)
GROUP BY ALL
