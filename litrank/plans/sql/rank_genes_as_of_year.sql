-- The main search on the literature up to each of three years.
WITH searches AS (
    SELECT year AS search, year AS collection, 'cancer' AS keywords FROM unnest([2010, 2015, 2020]) AS years(year)
),
postings AS (
    SELECT collection, source, symbol, term, tf
    FROM gene_articles
    JOIN current_articles USING (record_id)
    JOIN record_term_counts USING (record_id)
    JOIN searches ON year <= collection
),
$search_steps
SELECT search AS as_of_year, * EXCLUDE (search) FROM results
