-- The postings that differ between an index of the records before March 2024 and one of all records.
WITH earlier AS (
    SELECT record_id FROM article_versions
    WHERE epoch(issued_at) < epoch(TIMESTAMP '2024-03-01')
    QUALIFY version = max(version) OVER (PARTITION BY pmid)
),
earlier_index AS (
    SELECT source, symbol, term, sum(tf)::BIGINT AS earlier_tf
    FROM load_gene_dictionary
    JOIN all_links USING (gene_id)
    JOIN record_term_counts USING (pmid)
    JOIN earlier USING (record_id)
    GROUP BY ALL
)
SELECT source, symbol, term, coalesce(earlier_tf, 0) AS tf_before, coalesce(tf, 0) AS tf_after
FROM earlier_index FULL JOIN build_index USING (source, symbol, term)
WHERE tf_before <> tf_after
