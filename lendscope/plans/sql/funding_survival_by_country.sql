-- Kaplan-Meier estimate of the share of loans still unfunded, by country and days since posting.
WITH ends AS (
    SELECT country, posted_date, coalesce(status IN ('expired', 'fundraising'), false) AS waiting,
           CASE WHEN coalesce(status IN ('expired', 'fundraising'), false)
                THEN CASE WHEN api_response ->> '$.planned_expiration_date' IS NOT NULL
                          THEN least(CAST(replace(api_response ->> '$.planned_expiration_date', 'Z', '') AS TIMESTAMP),
                                     (SELECT max(posted_date) FROM loans)) END
                ELSE funded_date END AS ended
    FROM loans
), waits AS (
    SELECT country, waiting, date_diff('day', CAST(posted_date AS DATE), CAST(ended AS DATE)) AS day
    FROM ends WHERE CAST(ended AS DATE) >= CAST(posted_date AS DATE)
), steps AS (
    SELECT w.country, w.day, count(*) AS funded,
           (SELECT count(*) FROM waits o WHERE o.country IS NOT DISTINCT FROM w.country AND o.day >= w.day) AS at_risk
    FROM waits w WHERE NOT waiting GROUP BY w.country, w.day
)
SELECT country, CAST(day AS INTEGER) AS day, at_risk, funded,
       product(1 - funded / at_risk) OVER (PARTITION BY country ORDER BY day) AS unfunded_share
FROM steps
