-- The entries of every request's gene list.
SELECT DISTINCT request_id, regexp_replace(line, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g') AS symbol
FROM (SELECT request_id, unnest(string_split(genes, chr(10))) AS line FROM search_requests)
WHERE symbol <> ''
