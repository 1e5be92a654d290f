-- Lenders that each two partners have in common.
WITH used AS (
    SELECT DISTINCT partner_id, lender_id FROM loan_lenders JOIN loans ON loan_id = id WHERE partner_id IS NOT NULL
), sizes AS (
    SELECT partner_id, count(*) AS n FROM used GROUP BY partner_id
), pairs AS (
    SELECT a.partner_id AS partner_a, b.partner_id AS partner_b, count(*) AS shared
    FROM used a JOIN used b ON a.lender_id = b.lender_id AND a.partner_id < b.partner_id GROUP BY ALL
)
SELECT partner_a, partner_b, sa.n AS lenders_a, sb.n AS lenders_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.partner_id = partner_a JOIN sizes sb ON sb.partner_id = partner_b
