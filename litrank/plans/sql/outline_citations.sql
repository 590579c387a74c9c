-- Every citation as written, with its number of abstract sections.
SELECT pmid_text, version_text,
    len(regexp_extract_all(coalesce(abstract_xml, ''), '<AbstractText[\s/>]'))::INT AS n_sections
FROM citation_markup
WHERE root = 'PubmedArticle' AND has_citation
