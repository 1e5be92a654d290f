-- Lenders whose first funded loan was on each day or up to 27 days before it.
WITH lender AS (
    SELECT min(if(funded_date < '2006-04-19', posted_date, funded_date))::DATE AS since
    FROM loan_lenders JOIN loans ON loan_id = id AND status = 'funded'
    GROUP BY lender_id
)
SELECT span.day::DATE AS date, nullif(count(since), 0) AS new_lenders
FROM range('2006-06-01'::TIMESTAMP, (SELECT max(since) + 1 FROM lender)::TIMESTAMP, INTERVAL 1 DAY) span(day)
LEFT JOIN lender ON since BETWEEN greatest(span.day - INTERVAL 27 DAY, '2006-06-01') AND span.day
GROUP BY 1 ORDER BY 1
