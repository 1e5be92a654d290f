-- Days whose funded count is 4 or more population standard deviations from the previous 28 days' mean.
WITH f AS (SELECT CASE WHEN funded_date < TIMESTAMP '2006-04-19 00:00:00' THEN CAST(posted_date AS DATE) ELSE CAST(funded_date AS DATE) END AS d FROM loans WHERE status = 'funded'),
daily AS (SELECT d, count(*) AS c FROM f WHERE d IS NOT NULL GROUP BY d),
days AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM daily),
s AS (SELECT date, coalesce(c, 0) AS count FROM days LEFT JOIN daily ON daily.d = days.date),
w AS (
    SELECT date, count,
           count(*) OVER h AS n, avg(count) OVER h AS mean, stddev_pop(count) OVER h AS stddev
    FROM s WINDOW h AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), z AS (
    SELECT date, count, mean, stddev, CASE WHEN stddev = 0 THEN NULL ELSE (count - mean) / stddev END AS z FROM w WHERE n = 28
)
SELECT date, count, mean, stddev, z FROM z WHERE abs(z) >= 4
