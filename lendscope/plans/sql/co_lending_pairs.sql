-- Lender pairs (lender_a < lender_b, binary order) sharing at least five distinct loans.
WITH d AS (SELECT DISTINCT loan_id, lender_id FROM loan_lenders)
SELECT a.lender_id AS lender_a, b.lender_id AS lender_b, count(*) AS shared
FROM d a JOIN d b ON a.loan_id = b.loan_id AND a.lender_id < b.lender_id
GROUP BY 1, 2 HAVING count(*) >= 5
