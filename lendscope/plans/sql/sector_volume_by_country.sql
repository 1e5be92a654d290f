-- Funded loans and amount per funding year, country and the record's sector.
SELECT CAST(year(funded_date) AS INTEGER) AS year, country,
       json_extract_string(api_response, '$.sector') AS sector,
       count(*) AS loans, CAST(sum(funded_amount) AS BIGINT) AS amount
FROM loans WHERE status = 'funded' GROUP BY 1, 2, 3
