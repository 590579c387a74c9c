-- The searchable words of every article version.
SELECT record_id, pmid, term, count(*) AS tf
FROM (SELECT record_id, pmid, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM article_versions)
ANTI JOIN stop_words USING (term)
GROUP BY ALL
