-- Per setup: every (label, prediction) pair over the labels that occur, zeros included.
WITH d AS (SELECT * FROM detections WHERE label IS NOT NULL),
     classes AS (SELECT DISTINCT setup_id, CAST(label AS INTEGER) AS c FROM d)
SELECT a.setup_id, a.c AS label, b.c AS prediction,
       CAST((SELECT count(*) FROM d WHERE d.setup_id = a.setup_id
             AND d.label = a.c AND d.prediction = b.c) AS BIGINT) AS n
FROM classes a JOIN classes b ON a.setup_id = b.setup_id
