-- Distinct lender handles equal once outer white space and case are ignored.
WITH h AS (SELECT lender_id, count(*) AS links, lower(regexp_replace(lender_id, '^\s+|\s+$', '', 'g')) AS normal_id FROM loan_lenders GROUP BY lender_id),
v AS (SELECT normal_id, count(*) AS variants FROM h GROUP BY normal_id)
SELECT lender_id, normal_id, variants, links FROM h JOIN v USING (normal_id) WHERE variants > 1
