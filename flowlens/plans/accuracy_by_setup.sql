-- Per setup: counted rows, correct rows and their share.
SELECT setup_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM detections
WHERE label IS NOT NULL
GROUP BY setup_id
