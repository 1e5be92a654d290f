-- Per lender: loans with a known partner, distinct partners, top partner (ties to smallest id) and its share.
WITH pp AS (
    SELECT ll.lender_id, l.partner_id, count(DISTINCT ll.loan_id) AS n
    FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.partner_id IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY lender_id ORDER BY n DESC, partner_id ASC) AS rn FROM pp)
SELECT lender_id, CAST(sum(n) AS BIGINT) AS loans, count(*) AS partners,
       max(partner_id) FILTER (WHERE rn = 1) AS top_partner_id, max(n) FILTER (WHERE rn = 1) AS top_loans,
       max(n) FILTER (WHERE rn = 1) / CAST(sum(n) AS DOUBLE) AS share
FROM r GROUP BY lender_id
