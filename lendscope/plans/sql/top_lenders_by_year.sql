-- Lenders on the most funded loans per year of the effective funded day (dense rank <= 10).
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded'),
g AS (SELECT CAST(year(funded_on) AS INTEGER) AS year, lender_id, count(DISTINCT loan_id) AS loans FROM d WHERE funded_on IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY loans DESC) AS INTEGER) AS rank FROM g)
SELECT year, lender_id, loans, rank FROM r WHERE rank <= 10
