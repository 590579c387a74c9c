-- The positively graded genes of logged requests, with the gain of each request's ideal first page.
WITH graded AS (
    SELECT request_id, symbol, max(grade) AS grade,
        row_number() OVER (PARTITION BY request_id ORDER BY max(grade) DESC) AS place
    FROM relevance_labels SEMI JOIN search_requests USING (request_id)
    WHERE grade > 0
    GROUP BY request_id, symbol
)
SELECT request_id, symbol, grade,
    sum(grade / log2(place + 1)) FILTER (place <= 10) OVER (PARTITION BY request_id) AS ideal
FROM graded
