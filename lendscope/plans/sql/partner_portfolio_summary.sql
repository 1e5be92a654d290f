-- All-time portfolio of every partner: loans by status, amounts, first and last posting.
SELECT p.id, p.name, p.status, count(l.partner_id) AS loans,
       count(*) FILTER (WHERE l.status = 'funded') AS funded,
       count(*) FILTER (WHERE l.status = 'paid') AS paid,
       count(*) FILTER (WHERE l.status = 'expired') AS expired,
       count(*) FILTER (WHERE l.status = 'defaulted') AS defaulted,
       CAST(coalesce(sum(l.loan_amount), 0) AS BIGINT) AS requested,
       CAST(coalesce(sum(l.funded_amount), 0) AS BIGINT) AS raised,
       min(l.posted_date) AS first_posted, max(l.posted_date) AS last_posted
FROM partners p LEFT JOIN loans l ON l.partner_id = p.id
GROUP BY p.id, p.name, p.status
