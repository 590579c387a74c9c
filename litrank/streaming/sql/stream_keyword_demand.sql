-- The distinct requests for each lemma on each UTC day.
SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, lemma, count(DISTINCT request_id) AS n_requests
FROM request_terms JOIN term_lemmas USING (term)
GROUP BY ALL
