-- The article versions that nothing supersedes.
SELECT * FROM article_versions QUALIFY version = max(version) OVER (PARTITION BY pmid)
