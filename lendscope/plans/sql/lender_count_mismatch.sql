-- Loans whose reported lender count is null or differs from the number of stored links.
WITH c AS (SELECT loan_id, count(*) AS n FROM loan_lenders GROUP BY loan_id)
SELECT l.id, l.status, l.lender_count, coalesce(c.n, 0) AS stored_links, l.lender_count - coalesce(c.n, 0) AS difference
FROM loans l LEFT JOIN c ON c.loan_id = l.id
WHERE l.lender_count IS NULL OR l.lender_count <> coalesce(c.n, 0)
