-- Per posting year and top-level key of the stored record: loans with it, JSON nulls there, share of the year's loans.
WITH k AS (
    SELECT id, CAST(year(posted_date) AS INTEGER) AS year, unnest(json_keys(api_response)) AS key, api_response FROM loans
), e AS (
    SELECT year, key, count(DISTINCT id) AS loans,
           count(DISTINCT id) FILTER (WHERE json_type(api_response, '$."' || key || '"') = 'NULL') AS null_values
    FROM k GROUP BY 1, 2
), y AS (SELECT CAST(year(posted_date) AS INTEGER) AS year, count(DISTINCT id) AS n FROM loans GROUP BY 1)
SELECT e.year, key, loans, null_values, loans / CAST(y.n AS DOUBLE) AS share
FROM e JOIN y ON e.year IS NOT DISTINCT FROM y.year
