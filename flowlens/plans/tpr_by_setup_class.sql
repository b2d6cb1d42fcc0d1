-- True-positive rate of each class per setup; null without rows of the class.
WITH c AS (
  SELECT k.setup_id, k.c AS class,
         count(d.label) FILTER (WHERE d.label = k.c) AS n_class,
         count(d.label) FILTER (WHERE d.label = k.c AND d.prediction = k.c) AS tp
  FROM (SELECT setup_id, c FROM (SELECT DISTINCT setup_id FROM detections WHERE label IS NOT NULL),
        (VALUES (0), (1)) v(c)) k
  LEFT JOIN (SELECT * FROM detections WHERE label IS NOT NULL) d ON d.setup_id = k.setup_id
  GROUP BY k.setup_id, k.c)
SELECT setup_id, class, CAST(n_class AS BIGINT) AS n_class, CAST(tp AS BIGINT) AS tp,
       tp / NULLIF(n_class, 0) AS tpr
FROM c
