-- Per setup: Hamming loss, and log loss over rows with a probability (p clipped at 1e-15).
SELECT setup_id,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS hamming_loss,
       avg(-ln(greatest(probability[CAST(label AS INTEGER) + 1], 1e-15)))
         FILTER (WHERE probability IS NOT NULL) AS log_loss,
       CAST(count(*) FILTER (WHERE probability IS NOT NULL) AS BIGINT) AS n_log_loss
FROM detections
WHERE label IS NOT NULL
GROUP BY setup_id
