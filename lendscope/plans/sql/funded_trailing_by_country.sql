-- Trailing 28-day funded count and amount per country, from 2006-06-01 to the country's last funded day.
WITH f AS (
    SELECT country, CASE WHEN funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(posted_date AS DATE) ELSE CAST(funded_date AS DATE) END AS funded_on, funded_amount FROM loans WHERE status = 'funded'
), daily AS (
    SELECT country, funded_on, count(*) AS n, sum(funded_amount) AS amt FROM f WHERE funded_on IS NOT NULL GROUP BY 1, 2
), ends AS (SELECT country, max(funded_on) AS e FROM daily GROUP BY country),
days AS (
    SELECT country, CAST(unnest(generate_series(TIMESTAMP '2006-06-01', CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM ends WHERE e >= DATE '2006-06-01'
)
SELECT days.country, days.date,
       CAST(sum(n) OVER w AS BIGINT) AS number_funded, CAST(sum(amt) OVER w AS BIGINT) AS amount_funded
FROM days LEFT JOIN daily ON daily.funded_on = days.date AND daily.country IS NOT DISTINCT FROM days.country
WINDOW w AS (PARTITION BY days.country ORDER BY days.date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
