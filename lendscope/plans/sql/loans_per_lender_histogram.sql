-- Lenders and links per bucket of distinct loans per lender: 1..10, 11-20, 21-50, 51-100, 101-1000, 1001+.
WITH p AS (SELECT lender_id, count(DISTINCT loan_id) AS n FROM loan_lenders GROUP BY lender_id)
SELECT CAST(CASE WHEN n <= 10 THEN n WHEN n <= 20 THEN 11 WHEN n <= 50 THEN 21 WHEN n <= 100 THEN 51
                 WHEN n <= 1000 THEN 101 ELSE 1001 END AS BIGINT) AS bucket_low,
       count(*) AS lenders, CAST(sum(n) AS BIGINT) AS links
FROM p GROUP BY 1
