-- Loans funded on each day or up to 27 days before it, counted directly for every day.
WITH loan AS (
    SELECT if(funded_date < '2006-04-19', posted_date, funded_date)::DATE AS day, funded_amount AS amount
    FROM loans WHERE status = 'funded'
)
SELECT span.day::DATE AS date, nullif(count(loan.day), 0) AS number_funded, sum(amount)::BIGINT AS amount_funded
FROM range('2006-06-01'::TIMESTAMP, (SELECT max(day) + 1 FROM loan)::TIMESTAMP, INTERVAL 1 DAY) span(day)
LEFT JOIN loan ON loan.day BETWEEN greatest(span.day - INTERVAL 27 DAY, '2006-06-01') AND span.day
GROUP BY 1 ORDER BY 1
