-- The answers to all requests of the stream.
SELECT * FROM rank_genes_batch
