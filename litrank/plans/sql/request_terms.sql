-- The words of every distinct request, repeats included.
SELECT * FROM (
    SELECT request_id, sent_at, unnest(regexp_extract_all(lower(keywords), '[\pL\pM\pN]+')) AS term
    FROM (SELECT DISTINCT * FROM search_requests)
) ANTI JOIN stop_words USING (term)
