-- Partners with the ten largest funded amounts per funding year (dense rank, ties kept).
WITH g AS (
    SELECT CAST(year(l.funded_date) AS INTEGER) AS year, p.id AS partner_id, p.name AS partner_name,
           CAST(sum(l.funded_amount) AS BIGINT) AS amount, count(*) AS loans
    FROM loans l JOIN partners p ON p.id = l.partner_id
    WHERE l.status = 'funded' AND l.funded_date IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rank FROM g
)
SELECT year, partner_id, partner_name, amount, loans, rank FROM r WHERE rank <= 10
