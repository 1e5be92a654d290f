-- Maximal runs of absent ids between the smallest and largest stored loan id.
WITH s AS (SELECT DISTINCT id FROM loans), g AS (SELECT id, lag(id) OVER (ORDER BY id) AS prev FROM s)
SELECT prev + 1 AS first_id, id - 1 AS last_id, id - prev - 1 AS ids FROM g WHERE id - prev > 1
