-- Herfindahl index of funded volume across countries and across partners per funding year.
WITH b AS (
    SELECT CAST(year(funded_date) AS INTEGER) AS year, country, partner_id, funded_amount FROM loans
    WHERE status = 'funded' AND funded_date IS NOT NULL AND funded_amount IS NOT NULL
), t AS (SELECT year, sum(funded_amount) AS amount FROM b GROUP BY year),
c AS (SELECT year, country, sum(funded_amount) AS a FROM b GROUP BY year, country),
p AS (SELECT year, partner_id, sum(funded_amount) AS a FROM b GROUP BY year, partner_id),
cs AS (SELECT c.year, CASE WHEN t.amount = 0 THEN NULL ELSE c.a / CAST(t.amount AS DOUBLE) END AS s FROM c JOIN t USING (year)),
ps AS (SELECT p.year, CASE WHEN t.amount = 0 THEN NULL ELSE p.a / CAST(t.amount AS DOUBLE) END AS s FROM p JOIN t USING (year))
SELECT t.year, CAST(t.amount AS BIGINT) AS amount,
       (SELECT sum(s * s) FROM cs WHERE cs.year = t.year) AS country_hhi,
       (SELECT sum(s * s) FROM ps WHERE ps.year = t.year) AS partner_hhi,
       (SELECT max(s) FROM cs WHERE cs.year = t.year) AS top_share
FROM t
