-- Per partner and year of the effective funded day: funded loans, distinct lenders and links.
WITH f AS (
    SELECT l.id, p.id AS partner_id, p.name AS partner_name, CAST(year(CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END) AS INTEGER) AS year
    FROM loans l JOIN partners p ON p.id = l.partner_id
    WHERE l.status = 'funded' AND CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END IS NOT NULL
), c AS (SELECT partner_id, partner_name, year, count(*) AS loans FROM f GROUP BY 1, 2, 3),
k AS (
    SELECT partner_id, year, count(DISTINCT ll.lender_id) AS lenders, count(*) AS links
    FROM loan_lenders ll JOIN f ON f.id = ll.loan_id GROUP BY 1, 2
)
SELECT c.partner_id, c.partner_name, c.year, c.loans, coalesce(k.lenders, 0) AS lenders, coalesce(k.links, 0) AS links
FROM c LEFT JOIN k ON c.partner_id = k.partner_id AND c.year = k.year
