-- Per setup: trapezoid area under the precision-recall points, starting at (0, first precision).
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
  FROM h),
pts AS (
  SELECT setup_id, score, p_all, tp / NULLIF(p_all, 0) AS recall, tp / (tp + fp) AS precision FROM c),
seg AS (
  SELECT *, lag(recall, 1, 0) OVER (PARTITION BY setup_id ORDER BY score DESC) AS r0,
         coalesce(lag(precision) OVER (PARTITION BY setup_id ORDER BY score DESC), precision) AS p0
  FROM pts)
SELECT setup_id,
       CASE WHEN max(p_all) > 0 THEN sum((recall - r0) * (precision + p0) / 2) END AS auc_pr
FROM seg
GROUP BY setup_id
