-- The records that are no articles, and why.
SELECT record_id, file_name,
    CASE
        WHEN root IS NULL THEN 'malformed'
        WHEN root = 'DeleteCitation' THEN 'deletion'
        WHEN root = 'PubmedBookArticle' THEN 'book'
        WHEN root <> 'PubmedArticle' OR NOT has_citation THEN 'other'
        WHEN NOT regexp_full_match(coalesce(pmid_text, ''), ' *[0-9]{1,18} *') THEN 'bad_pmid'
        WHEN NOT regexp_full_match(coalesce(version_text, ''), ' *[0-9]{1,9} *') THEN 'bad_version'
    END AS reason
FROM citation_markup
WHERE reason IS NOT NULL
