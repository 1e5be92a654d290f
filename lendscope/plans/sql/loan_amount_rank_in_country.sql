-- Rank of each funded loan's requested amount within its country and posting year.
SELECT id, country, CAST(year(posted_date) AS INTEGER) AS year, loan_amount,
       CAST(rank() OVER g AS INTEGER) AS rank, coalesce(percent_rank() OVER g, 0.0) AS pct_rank
FROM loans WHERE status = 'funded' AND loan_amount IS NOT NULL
WINDOW g AS (PARTITION BY country, year(posted_date) ORDER BY loan_amount DESC)
