-- Monthly lender cohorts by first funded loan, and active cohort lenders in each later month.
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded'),
m AS (SELECT DISTINCT lender_id, CAST(date_trunc('month', funded_on) AS DATE) AS month FROM d WHERE funded_on IS NOT NULL),
c AS (SELECT lender_id, min(month) AS cohort FROM m GROUP BY lender_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since, count(*) AS active, s.cohort_size
FROM m JOIN c USING (lender_id) JOIN s USING (cohort)
GROUP BY 1, 2, 4
