-- The lemma of every word of the articles and the requests.
SELECT term, coalesce(lemma, CASE
    WHEN length(term) <= 3 THEN term
    WHEN regexp_matches(term, '[^ae]ies$') THEN left(term, -3) || 'y'
    WHEN regexp_matches(term, '[^us]s$') THEN left(term, -1)
    ELSE term
END) AS lemma
FROM (SELECT term FROM record_term_counts UNION SELECT term FROM request_terms)
LEFT JOIN word_forms USING (term)
