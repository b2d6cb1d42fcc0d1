-- Every scoring event with its attack probability, class-1 raw score, class and label.
SELECT det_id, setup_id, flow_id, probability[2] AS p_attack, raw_prediction[2] AS score,
       prediction, label
FROM detections
