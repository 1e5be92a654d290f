-- Share of each partner's settled loans (status known, not fundraising) that expired or defaulted.
SELECT p.id AS partner_id, p.name AS partner_name, p.status AS partner_status, count(*) AS loans,
       count(*) FILTER (WHERE l.status = 'expired') AS expired,
       count(*) FILTER (WHERE l.status = 'defaulted') AS defaulted,
       count(*) FILTER (WHERE l.status = 'expired') / CAST(count(*) AS DOUBLE) AS expiry_rate,
       count(*) FILTER (WHERE l.status = 'defaulted') / CAST(count(*) AS DOUBLE) AS default_rate
FROM loans l JOIN partners p ON p.id = l.partner_id
WHERE l.status IS NOT NULL AND l.status <> 'fundraising'
GROUP BY p.id, p.name, p.status
