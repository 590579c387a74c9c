-- The profiles that are stored after the changes.
WITH built AS (SELECT source, symbol, sum(length(text)) AS built_chars FROM build_profiles GROUP BY ALL)
SELECT source, symbol,
    CASE WHEN seq IS NULL THEN 'kept' WHEN built_chars IS NULL THEN 'inserted' ELSE 'replaced' END AS state,
    seq,
    coalesce(length(text), built_chars)::BIGINT AS n_chars
FROM built FULL JOIN compact_change_log USING (source, symbol)
WHERE seq IS NULL OR text IS NOT NULL
