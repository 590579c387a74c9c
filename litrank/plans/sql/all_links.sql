-- The links of both sources.
SELECT * FROM load_curated_links
UNION ALL
SELECT * FROM load_mined_links
