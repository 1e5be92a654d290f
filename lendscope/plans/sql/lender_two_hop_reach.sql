-- Per lender: distinct loans and distinct other lenders on those loans.
WITH d AS (SELECT DISTINCT loan_id, lender_id FROM loan_lenders),
co AS (SELECT DISTINCT a.lender_id, b.lender_id AS other FROM d a JOIN d b ON a.loan_id = b.loan_id AND a.lender_id <> b.lender_id),
c AS (SELECT lender_id, count(*) AS co_lenders FROM co GROUP BY 1)
SELECT lender_id, count(*) AS loans, coalesce(max(c.co_lenders), 0) AS co_lenders
FROM d LEFT JOIN c USING (lender_id) GROUP BY lender_id
