-- Per country and year: funded loans, distinct lenders on them, and those also lending in another country that year.
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded'),
lc AS (
    SELECT l.country, CAST(year(CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END) AS INTEGER) AS year, count(*) AS loans
    FROM loans l WHERE l.status = 'funded' AND CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT DISTINCT lender_id, CAST(year(funded_on) AS INTEGER) AS year, country FROM d WHERE funded_on IS NOT NULL),
k AS (SELECT lender_id, year, count(*) AS nc FROM t GROUP BY 1, 2),
r AS (
    SELECT t.country, t.year, count(*) AS lenders, count(*) FILTER (WHERE k.nc > 1) AS lenders_elsewhere
    FROM t JOIN k USING (lender_id, year) GROUP BY 1, 2
)
SELECT lc.country, lc.year, lc.loans, coalesce(r.lenders, 0) AS lenders, coalesce(r.lenders_elsewhere, 0) AS lenders_elsewhere
FROM lc LEFT JOIN r ON lc.country IS NOT DISTINCT FROM r.country AND lc.year = r.year
