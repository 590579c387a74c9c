-- A search with each article in the place of a profile.
WITH searches AS (SELECT 1 AS search, 'seizures, brain tumour' AS keywords),
postings AS (SELECT 'articles' AS source, pmid::VARCHAR AS symbol, term, tf FROM article_term_counts),
$search_steps
SELECT symbol::BIGINT AS pmid, rank, row_number() OVER (ORDER BY rank DESC, symbol::BIGINT) AS position FROM scores
