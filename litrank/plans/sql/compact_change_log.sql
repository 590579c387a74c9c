-- The newest change of each profile.
SELECT DISTINCT source, symbol, seq, text, n_changes
FROM profile_changes
JOIN (SELECT source, symbol, max(seq) AS seq, count(DISTINCT seq) AS n_changes FROM profile_changes GROUP BY ALL)
    USING (source, symbol, seq)
