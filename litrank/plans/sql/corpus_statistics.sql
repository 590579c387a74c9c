-- The count and mean length of each source's non-empty profiles.
SELECT source, count(dl) AS n_profiles, coalesce(sum(dl), 0)::BIGINT AS n_terms, sum(dl)::DOUBLE / count(dl) AS avgdl
FROM both_sources LEFT JOIN (SELECT * FROM profile_lengths WHERE dl > 0) USING (source)
GROUP BY source
