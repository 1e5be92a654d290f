-- Days from posting to funding per country and posting year: count, mean, lower median and 90th percentile
-- (the smallest value with at least half, resp. 90%, of the values at or below it).
WITH v AS (
    SELECT country, CAST(year(posted_date) AS INTEGER) AS year,
           date_diff('microsecond', posted_date, funded_date) / 86400000000.0 AS days
    FROM loans WHERE status = 'funded' AND funded_date IS NOT NULL AND posted_date IS NOT NULL AND funded_date >= posted_date
), r AS (
    SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY days) AS rn,
           count(*) OVER (PARTITION BY country, year) AS n
    FROM v
)
SELECT country, year, count(*) AS loans, avg(days) AS mean_days,
       max(days) FILTER (WHERE rn = greatest(1, CAST(ceil(n * 5 / 10.0) AS BIGINT))) AS median_days,
       max(days) FILTER (WHERE rn = greatest(1, CAST(ceil(n * 9 / 10.0) AS BIGINT))) AS p90_days
FROM r GROUP BY 1, 2
