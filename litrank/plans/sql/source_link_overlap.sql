-- Each gene's curated and mined articles, compared.
SELECT symbol,
    count(DISTINCT pmid) FILTER (source = 'EntrezGene') AS n_curated,
    count(DISTINCT pmid) FILTER (source = 'PubTator') AS n_mined,
    n_curated + n_mined - count(DISTINCT pmid) AS n_both,
    n_both / count(DISTINCT pmid) AS jaccard,
    n_both / nullif(n_curated, 0) AS mined_recall
FROM gene_articles
GROUP BY symbol
