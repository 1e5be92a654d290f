-- Expired loans per country and posting year: requested, raised, unraised gap and expiry rate.
SELECT country, CAST(year(posted_date) AS INTEGER) AS year,
       count(*) FILTER (WHERE status = 'expired') AS expired,
       CAST(sum(loan_amount) FILTER (WHERE status = 'expired') AS BIGINT) AS requested,
       CAST(sum(funded_amount) FILTER (WHERE status = 'expired') AS BIGINT) AS raised,
       CAST(sum(loan_amount - funded_amount) FILTER (WHERE status = 'expired') AS BIGINT) AS gap,
       count(*) FILTER (WHERE status = 'expired') / CAST(count(*) AS DOUBLE) AS expiry_rate
FROM loans WHERE status IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status = 'expired') > 0
