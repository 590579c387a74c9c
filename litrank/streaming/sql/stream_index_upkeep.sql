-- The terms of each profile's newest change.
SELECT source, symbol, term, count(*) AS tf, seq
FROM (
    SELECT source, symbol, seq, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM compact_change_log
)
ANTI JOIN stop_words USING (term)
GROUP BY ALL
