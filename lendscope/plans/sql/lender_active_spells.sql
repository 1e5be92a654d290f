-- Lender histories split into spells separated by gaps of more than 90 days.
WITH d AS (SELECT ll.loan_id, ll.lender_id, CASE WHEN l.funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(l.posted_date AS DATE) ELSE CAST(l.funded_date AS DATE) END AS funded_on, l.country, l.partner_id FROM loan_lenders ll JOIN loans l ON l.id = ll.loan_id WHERE l.status = 'funded'),
days AS (SELECT lender_id, funded_on, count(DISTINCT loan_id) AS n FROM d WHERE funded_on IS NOT NULL GROUP BY 1, 2),
f AS (
    SELECT *, CASE WHEN date_diff('day', lag(funded_on) OVER (PARTITION BY lender_id ORDER BY funded_on), funded_on) <= 90 THEN 0 ELSE 1 END AS new_spell
    FROM days
), s AS (
    SELECT *, CAST(sum(new_spell) OVER (PARTITION BY lender_id ORDER BY funded_on ROWS UNBOUNDED PRECEDING) AS INTEGER) AS spell_no FROM f
)
SELECT lender_id, spell_no, min(funded_on) AS spell_start, max(funded_on) AS spell_end, CAST(sum(n) AS BIGINT) AS loans
FROM s GROUP BY 1, 2
