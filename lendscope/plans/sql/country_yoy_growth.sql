-- Funded amount per country and year against the previous year (0 when absent).
WITH y AS (
    SELECT country, CAST(year(funded_date) AS INTEGER) AS year, CAST(coalesce(sum(funded_amount), 0) AS BIGINT) AS amount
    FROM loans WHERE status = 'funded' AND funded_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.country, a.year, a.amount, coalesce(b.amount, 0) AS prev_amount,
       CASE WHEN coalesce(b.amount, 0) = 0 THEN NULL
            ELSE (a.amount - b.amount) / CAST(b.amount AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1
