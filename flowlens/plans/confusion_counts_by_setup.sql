-- Per setup and true label: rows predicted as class 0 and as class 1.
SELECT setup_id, CAST(label AS INTEGER) AS label,
       CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS pred_0,
       CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS pred_1
FROM detections
WHERE label IS NOT NULL
GROUP BY setup_id, label
