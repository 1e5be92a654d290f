-- Link loan ids with no stored loan: links and distinct lenders per id.
SELECT loan_id, count(*) AS links, count(DISTINCT lender_id) AS lenders
FROM loan_lenders WHERE loan_id NOT IN (SELECT id FROM loans) GROUP BY loan_id
