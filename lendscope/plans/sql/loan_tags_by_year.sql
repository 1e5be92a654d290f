-- Loans per tag name and posting year, with the share of that year's loans.
WITH t AS (
    SELECT id, CAST(year(posted_date) AS INTEGER) AS year, unnest(CAST(json_extract(api_response, '$.tags') AS JSON[])) AS tag_json
    FROM loans WHERE json_type(api_response, '$.tags') = 'ARRAY'
), g AS (
    SELECT year, json_extract_string(tag_json, '$.name') AS tag, count(DISTINCT id) AS loans
    FROM t WHERE json_extract_string(tag_json, '$.name') IS NOT NULL GROUP BY 1, 2
), y AS (SELECT CAST(year(posted_date) AS INTEGER) AS year, count(DISTINCT id) AS n FROM loans GROUP BY 1)
SELECT g.year, tag, loans, loans / CAST(y.n AS DOUBLE) AS share FROM g JOIN y ON g.year IS NOT DISTINCT FROM y.year
