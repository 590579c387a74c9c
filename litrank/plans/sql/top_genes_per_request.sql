-- The first page of every request.
SELECT * FROM rank_genes_batch WHERE gn <= 10
