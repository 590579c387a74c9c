-- The pieces of each record, found by patterns. This covers plain markup, with the PMID first in its
-- citation and inline tags at most three deep; comments, CDATA and prologs are tested separately.
WITH checked AS (
    SELECT *,
        coalesce(
            regexp_full_match(xml, '(?s)\s*<.*>\s*')
            AND regexp_full_match(xml, '(?:[^<&]|&(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);|<[^<>]+>)*')
            AND '' = list_reduce(
                regexp_extract_all(xml, '<(/?[^\s<>/]+)(?:\s[^<>]*[^<>/]|\s)?>', 1),
                lambda path, tag: CASE
                    WHEN tag[1] <> '/' THEN path || '/' || tag
                    WHEN ends_with(path, tag) THEN left(path, -length(tag))
                    ELSE '!'
                END,
                ''
            ),
            false
        ) AS is_well_formed,
        regexp_extract(xml, '<MedlineCitation[^>]*>\s*(<PMID[^>]*>[^<]*</PMID>)', 1) AS pmid_xml
    FROM citation_records
)
SELECT record_id, file_name, issued_at, xml,
    CASE WHEN is_well_formed THEN regexp_extract(xml, '<([^\s<>/]+)', 1) END AS root,
    regexp_matches(xml, '<MedlineCitation[\s/>]') AS has_citation,
    regexp_extract_all(pmid_xml, '>([^<]*)<', 1)[1] AS pmid_text,
    regexp_extract_all(pmid_xml, '\sVersion="([^"]*)"', 1)[1] AS version_text,
    regexp_extract(xml, '(?s)<ArticleTitle[^>/]*>(.*?)</ArticleTitle>', 1) AS title_xml,
    regexp_extract_all(xml, '(?s)<Abstract\s*/>|<Abstract>.*?</Abstract>')[1] AS abstract_xml,
    regexp_extract(xml, '(?s)<PubDate>(.*?)</PubDate>', 1) AS date_xml
FROM checked
