-- Loan volume on partner ids that are not in the partners table.
SELECT partner_id, count(*) AS loans, count(*) FILTER (WHERE status = 'funded') AS funded,
       CAST(sum(funded_amount) FILTER (WHERE status = 'funded') AS BIGINT) AS amount,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted
FROM loans WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM partners)
GROUP BY partner_id
