-- The labels of the two kinds of evidence.
SELECT unnest(['EntrezGene', 'PubTator']) AS source
