-- The score of every matching profile.
WITH searches AS (SELECT 1 AS search, 'Tumours of the kidney, kidneys and naïve mice zzqj' AS keywords),
postings AS (SELECT * FROM build_index),
$search_steps
SELECT source, symbol, rank FROM scores
