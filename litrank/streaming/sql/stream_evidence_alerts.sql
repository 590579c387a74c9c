-- The genes of every article version that holds a form of the standing keywords, both singular.
WITH standing AS (
    SELECT coalesce(lemma, term) AS lemma
    FROM unnest(['cancer', 'tumour']) AS words(term) LEFT JOIN word_forms USING (term)
),
matched AS (
    SELECT record_id, pmid, sum(tf)::BIGINT AS n_matches
    FROM record_term_counts JOIN term_lemmas USING (term) SEMI JOIN standing USING (lemma)
    GROUP BY ALL
)
SELECT DISTINCT record_id, source, symbol, pmid, n_matches
FROM matched JOIN all_links USING (pmid) JOIN load_gene_dictionary USING (gene_id)
