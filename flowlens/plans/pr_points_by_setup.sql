-- Per setup: the precision-recall point of each distinct class-1 raw score.
WITH h AS (
  SELECT setup_id, raw_prediction[2] AS score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM detections WHERE label IS NOT NULL
  GROUP BY setup_id, raw_prediction[2]),
c AS (
  SELECT setup_id, score,
         sum(pos) OVER (PARTITION BY setup_id ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY setup_id ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY setup_id) AS p_all
  FROM h)
SELECT setup_id, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / NULLIF(p_all, 0) AS recall, tp / (tp + fp) AS precision
FROM c
