-- The accepted records in all their versions, with their texts decoded.
WITH encoded AS (
    SELECT *,
        list_filter(
            string_split(
                list_reduce(
                    ['inner', 'middle', 'outer'],
                    lambda markup, depth: regexp_replace(markup, '<[^<>]*/>|<[^/<>][^<>]*>[^<]*</[^<>]*>', chr(1), 'g'),
                    title_xml
                ),
                chr(1)
            ),
            lambda run: run <> ''
        )[1] AS title,
        nullif(regexp_replace(title_xml, '<[^>]*>', '', 'g'), '') AS full_title,
        regexp_replace(
            array_to_string(
                regexp_extract_all(abstract_xml, '(?s)<AbstractText[^>]*/>|<AbstractText.*?</AbstractText>'), ' '
            ),
            '<[^>]*>', '', 'g'
        ) AS abstract
    FROM citation_markup ANTI JOIN validate_citations USING (record_id)
),
decoded AS (
    SELECT *,
        list_transform([title, full_title, abstract], lambda part: array_to_string(
            list_transform(regexp_extract_all(part, '&[^;]+;|[^&]+'), lambda run: CASE
                WHEN run = '&lt;' THEN '<'
                WHEN run = '&gt;' THEN '>'
                WHEN run = '&amp;' THEN '&'
                WHEN run = '&quot;' THEN '"'
                WHEN run = '&apos;' THEN chr(39)
                WHEN run LIKE '&#%' THEN chr(('0' || run[3:-2])::INT)
                ELSE run
            END),
            ''
        )) AS parts
    FROM encoded
),
named AS (
    SELECT record_id, issued_at, abstract_xml,
        trim(pmid_text, ' ')::BIGINT AS pmid,
        trim(version_text, ' ')::INT AS version,
        parts[1] AS title,
        parts[2] AS full_title,
        regexp_replace(parts[3], '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS abstract,
        regexp_extract_all(regexp_replace(date_xml, '<[^>]*>', '', 'g'), '[0-9]{4}')[1]::INT AS year
    FROM decoded
)
SELECT *, concat(title || ' ', abstract || ' ') AS text FROM named
