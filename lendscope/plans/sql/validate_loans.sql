-- One row per (loan id, broken rule).
WITH b AS (
    SELECT l.*, p.id AS known_id FROM loans l LEFT JOIN (SELECT DISTINCT id FROM partners) p ON p.id = l.partner_id
)
SELECT id, 'status_unknown' AS rule FROM b WHERE status IS NULL OR status NOT IN ('funded', 'paid', 'in_repayment', 'defaulted', 'expired', 'refunded', 'fundraising')
UNION ALL SELECT id, 'funded_before_posted' FROM b WHERE funded_date < posted_date
UNION ALL SELECT id, 'funded_without_date' FROM b WHERE status = 'funded' AND funded_date IS NULL
UNION ALL SELECT id, 'amount_over_request' FROM b WHERE funded_amount > loan_amount
UNION ALL SELECT id, 'amount_missing' FROM b WHERE funded_amount IS NULL
UNION ALL SELECT id, 'country_missing' FROM b WHERE country IS NULL
UNION ALL SELECT id, 'country_untrimmed' FROM b WHERE country <> regexp_replace(country, '^\s+|\s+$', '', 'g')
UNION ALL SELECT id, 'partner_missing' FROM b WHERE partner_id IS NULL
UNION ALL SELECT id, 'partner_unknown' FROM b WHERE partner_id IS NOT NULL AND known_id IS NULL
