-- The indexed forms of each request's keywords.
SELECT request_id, lemma, term, qtf
FROM (SELECT request_id, lemma, count(*)::INT AS qtf FROM request_terms JOIN term_lemmas USING (term) GROUP BY ALL)
LEFT JOIN (SELECT * FROM term_lemmas SEMI JOIN build_index USING (term)) USING (lemma)
