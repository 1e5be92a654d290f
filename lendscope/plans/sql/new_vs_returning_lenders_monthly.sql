-- Active lenders per month split into first-time and returning lenders.
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded'),
m AS (SELECT DISTINCT lender_id, CAST(date_trunc('month', funded_on) AS DATE) AS month FROM d WHERE funded_on IS NOT NULL),
f AS (SELECT lender_id, min(month) AS first_month FROM m GROUP BY lender_id)
SELECT month, count(*) AS active, count(*) FILTER (WHERE month = first_month) AS new,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning
FROM m JOIN f USING (lender_id) GROUP BY month
