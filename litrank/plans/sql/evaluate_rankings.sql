-- The quality of each judged request's ranking.
SELECT request_id,
    count(*) AS n_relevant,
    coalesce(sum(grade / log2(gn + 1)) FILTER (gn <= 10), 0) / min(ideal) AS ndcg10,
    coalesce(1 / min(gn), 0) AS reciprocal_rank
FROM relevant_genes LEFT JOIN gene_positions USING (request_id, symbol)
GROUP BY request_id
