-- Per setup: exact ROC area as the chance a positive outranks a negative (ties count half).
WITH h AS (
  SELECT setup_id, raw_prediction[2] AS score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM detections WHERE label IS NOT NULL
  GROUP BY setup_id, raw_prediction[2]),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY setup_id ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM h)
SELECT setup_id,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
GROUP BY setup_id
