-- Loans open for funding on each day (posted, not yet funded) and their requested amount.
WITH c AS (
    SELECT CAST(posted_date AS DATE) AS p, CAST(funded_date AS DATE) AS f, funded_date, posted_date, loan_amount
    FROM loans WHERE posted_date IS NOT NULL AND status IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(CAST(min(p) AS TIMESTAMP), CAST(max(p) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM c
)
SELECT date,
       (SELECT count(*) FROM c WHERE c.p <= date AND (c.funded_date IS NULL OR c.f > date) AND NOT coalesce(c.funded_date < c.posted_date, false)) AS open_loans,
       (SELECT CAST(coalesce(sum(loan_amount), 0) AS BIGINT) FROM c WHERE c.p <= date AND (c.funded_date IS NULL OR c.f > date) AND NOT coalesce(c.funded_date < c.posted_date, false)) AS open_amount
FROM days
