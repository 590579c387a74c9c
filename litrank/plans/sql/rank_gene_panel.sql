-- A search of a pasted list of candidates.
WITH searches AS (
    SELECT 1 AS search,
        'therapy of heart and kidney tumours' AS keywords,
        e' kanj4\r\nGURBRAJ12\n\nZUJ1\nzuj1\nTOPLIQ2, VREW9\nPINW9\t\nKEQ8\nNOSUCH1' AS genes
),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT * EXCLUDE (search) FROM results
