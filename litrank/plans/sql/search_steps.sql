-- From `searches` (search, keywords) and `postings` (source, symbol, term, tf) to scores and results.
-- A search may also have genes, type, k1 and b, and both tables a collection with its own statistics.
asked AS (
    SELECT search, keywords, genes, type,
        coalesce(k1, 12e-1) AS k1, coalesce(b, 75e-2) AS b, coalesce(collection, 0) AS collection
    FROM (
        SELECT * FROM searches
        UNION ALL BY NAME
        SELECT '' AS genes, '' AS type, 0e0 AS k1, 0e0 AS b, 0 AS collection WHERE false
    )
),
indexed AS (
    SELECT source, symbol, term, tf, coalesce(collection, 0) AS collection
    FROM (SELECT * FROM postings UNION ALL BY NAME SELECT 0 AS collection WHERE false)
),
asked_terms AS (
    SELECT * FROM (SELECT search, unnest(regexp_extract_all(lower(keywords), '[\pL\pM\pN]+')) AS term FROM asked)
    ANTI JOIN stop_words USING (term)
),
lemmas AS (
    SELECT term, coalesce(lemma, CASE
        WHEN length(term) <= 3 THEN term
        WHEN regexp_matches(term, '[^ae]ies$') THEN left(term, -3) || 'y'
        WHEN regexp_matches(term, '[^us]s$') THEN left(term, -1)
        ELSE term
    END) AS lemma
    FROM (SELECT term FROM indexed UNION SELECT term FROM asked_terms) LEFT JOIN word_forms USING (term)
),
pooled AS (
    SELECT collection, source, symbol, lemma, sum(tf)::BIGINT AS tf FROM indexed JOIN lemmas USING (term) GROUP BY ALL
),
lengths AS (SELECT collection, source, symbol, sum(tf)::BIGINT AS dl FROM indexed GROUP BY ALL),
sizes AS (SELECT collection, source, count(*) AS n, sum(dl)::DOUBLE / count(*) AS avgdl FROM lengths GROUP BY ALL),
frequencies AS (SELECT collection, source, lemma, count(*) AS n_holders FROM pooled GROUP BY ALL),
weights AS (
    SELECT search, collection, source, lemma, qtf, k1, b, avgdl,
        coalesce(n_holders, 0) AS df,
        ln((n + 1) / (df + 5e-1)) * 9 * qtf / (8 + qtf) AS w,
        sum(floor(1e9 * (w * (k1 + 1)) + 5e-1)::BIGINT) OVER (PARTITION BY search, source) AS ceiling
    FROM (SELECT search, lemma, count(*)::INT AS qtf FROM asked_terms JOIN lemmas USING (term) GROUP BY ALL)
    JOIN asked USING (search)
    JOIN sizes USING (collection)
    LEFT JOIN frequencies USING (collection, source, lemma)
),
shares AS (
    SELECT search, source, symbol, lemma, tf, ceiling,
        floor(1e9 * (w * (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avgdl))) + 5e-1)::BIGINT AS share
    FROM weights JOIN pooled USING (collection, source, lemma) JOIN lengths USING (collection, source, symbol)
),
scores AS (
    SELECT search, source, symbol, (1000 * sum(share) // ceiling)::INT AS rank
    FROM shares
    GROUP BY search, source, symbol, ceiling
),
listed AS (
    SELECT search, lower(regexp_replace(line, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g')) AS entry
    FROM (SELECT search, unnest(string_split(genes, chr(10))) AS line FROM asked)
    WHERE entry <> ''
),
hits AS (
    SELECT search, symbol AS geneName, source AS sourcetype, gene_id::VARCHAR AS nbkid, description AS title, rank
    FROM scores JOIN asked USING (search) JOIN load_gene_dictionary USING (symbol) JOIN load_gene_info USING (gene_id)
    WHERE (type = source OR coalesce(type, '') NOT IN ('EntrezGene', 'PubTator'))
        AND (
            NOT EXISTS (SELECT 1 FROM listed WHERE listed.search = scores.search)
            OR EXISTS (SELECT 1 FROM listed WHERE listed.search = scores.search AND entry = lower(scores.symbol))
        )
),
positions AS (
    SELECT *, row_number() OVER (PARTITION BY search ORDER BY max_rank DESC, avg_rank DESC, geneName) AS gn
    FROM (
        SELECT search, geneName, count(*) AS n_hits, max(rank) AS max_rank, (sum(rank) // count(*))::INT AS avg_rank
        FROM hits
        GROUP BY ALL
    )
),
results AS (
    SELECT search, gn, geneName, sourcetype, nbkid, title, rank
    FROM hits JOIN positions USING (search, geneName)
    WHERE rank = max_rank
)
