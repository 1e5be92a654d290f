-- Lenders whose last funded loan is more than 365 days before the latest funded day.
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded'),
a AS (SELECT max(CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END) AS as_of FROM loans l WHERE l.status = 'funded'),
p AS (SELECT lender_id, max(funded_on) AS last_loan_on, count(DISTINCT loan_id) AS loans FROM d GROUP BY lender_id)
SELECT lender_id, last_loan_on, CAST(date_diff('day', last_loan_on, a.as_of) AS INTEGER) AS days_inactive, loans
FROM p, a WHERE last_loan_on IS NOT NULL AND date_diff('day', last_loan_on, a.as_of) > 365
