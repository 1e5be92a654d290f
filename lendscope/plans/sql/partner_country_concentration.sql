-- Per partner: countries, funded amount, Herfindahl index across countries, largest country.
WITH c AS (
    SELECT partner_id, country, sum(funded_amount) AS a FROM loans
    WHERE status = 'funded' AND partner_id IS NOT NULL AND funded_amount IS NOT NULL
    GROUP BY partner_id, country
), t AS (SELECT partner_id, sum(a) AS amount, count(*) AS countries FROM c GROUP BY partner_id),
top AS (
    SELECT partner_id, country FROM (
        SELECT partner_id, country, row_number() OVER (PARTITION BY partner_id ORDER BY a DESC, country ASC NULLS LAST) AS r FROM c
    ) WHERE r = 1
)
SELECT t.partner_id, t.countries, CAST(t.amount AS BIGINT) AS amount,
       CASE WHEN t.amount = 0 THEN NULL ELSE (SELECT sum((c.a / CAST(t.amount AS DOUBLE)) ^ 2) FROM c WHERE c.partner_id = t.partner_id) END AS hhi,
       top.country AS top_country
FROM t JOIN top USING (partner_id)
