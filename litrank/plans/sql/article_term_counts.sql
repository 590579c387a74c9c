-- The searchable words of every current article.
SELECT pmid, term, sum(tf)::BIGINT AS tf
FROM record_term_counts SEMI JOIN current_articles USING (record_id)
GROUP BY ALL
