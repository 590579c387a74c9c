-- Each source's lemmas with their frequencies.
SELECT source, lemma, count(DISTINCT term)::INT AS n_forms, count(DISTINCT symbol) AS df, sum(tf)::BIGINT AS total_tf
FROM build_index JOIN term_lemmas USING (term)
GROUP BY ALL
