-- Funded count and amount with subtotals: (year, country, partner), (year, country), (year), all.
WITH b AS (
    SELECT CAST(year(funded_date) AS INTEGER) AS year, country, partner_id, funded_amount
    FROM loans WHERE status = 'funded' AND funded_date IS NOT NULL
)
SELECT 'partner' AS level, year, country, partner_id, count(*) AS number_funded, CAST(sum(funded_amount) AS BIGINT) AS amount_funded FROM b GROUP BY year, country, partner_id
UNION ALL
SELECT 'country', year, country, NULL, count(*), CAST(sum(funded_amount) AS BIGINT) FROM b GROUP BY year, country
UNION ALL
SELECT 'year', year, NULL, NULL, count(*), CAST(sum(funded_amount) AS BIGINT) FROM b GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(funded_amount) AS BIGINT) FROM b
