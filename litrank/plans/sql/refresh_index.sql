-- The postings after the changes.
SELECT * FROM build_index ANTI JOIN profile_changes USING (source, symbol)
UNION ALL
SELECT source, symbol, term, tf FROM stream_index_upkeep
