-- The first 20 scoring events by event id.
SELECT det_id, setup_id, flow_id, probability[2] AS p_attack, prediction, label
FROM detections
ORDER BY det_id
LIMIT 20
