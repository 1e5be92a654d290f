-- Per lender on funded loans: first and last funded day, funded loans, undated loans.
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded')
SELECT lender_id, min(funded_on) AS first_loan_on, max(funded_on) AS last_loan_on,
       count(DISTINCT loan_id) AS loans, count(DISTINCT loan_id) FILTER (WHERE funded_on IS NULL) AS undated_loans
FROM d GROUP BY lender_id
