-- Loans posted and amount requested per posting day, with funded and expired counts.
SELECT CAST(posted_date AS DATE) AS date, count(*) AS posted, CAST(sum(loan_amount) AS BIGINT) AS requested,
       count(*) FILTER (WHERE status = 'funded') AS funded, count(*) FILTER (WHERE status = 'expired') AS expired,
       count(*) FILTER (WHERE status = 'funded') / CAST(count(*) AS DOUBLE) AS funded_share
FROM loans WHERE posted_date IS NOT NULL GROUP BY 1
