-- Partners whose normalised name (trimmed, inner white space collapsed, lower case) is shared with another id.
WITH n AS (
    SELECT DISTINCT id, name, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normal_name
    FROM partners WHERE name IS NOT NULL
), s AS (SELECT normal_name, count(DISTINCT id) AS ids FROM n GROUP BY normal_name)
SELECT id, name, normal_name, ids FROM n JOIN s USING (normal_name) WHERE ids > 1
