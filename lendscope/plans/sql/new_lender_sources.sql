-- New lenders by partner and year of their first funded loan, and how many lent again within a year.
WITH dated AS (
    SELECT lender_id, loan_id, partner_id,
           CAST(CASE WHEN funded_date < TIMESTAMP '2006-04-19' THEN posted_date ELSE funded_date END AS DATE) AS day
    FROM loan_lenders JOIN loans ON loan_id = id WHERE status = 'funded'
), firsts AS (
    SELECT * FROM dated WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lender_id ORDER BY day, loan_id) = 1
)
SELECT partner_id, CAST(year(day) AS INTEGER) AS year, count(*) AS new_lenders,
       count(*) FILTER (EXISTS (SELECT 1 FROM dated d WHERE d.lender_id = f.lender_id AND d.day - f.day BETWEEN 1 AND 365)) AS returned,
       count(*) FILTER (EXISTS (SELECT 1 FROM dated d WHERE d.lender_id = f.lender_id AND d.partner_id = f.partner_id
                                AND d.day - f.day BETWEEN 1 AND 365)) AS returned_same_partner
FROM firsts f GROUP BY ALL
