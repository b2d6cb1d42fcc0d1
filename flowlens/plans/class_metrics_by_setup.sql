-- Per setup and class: precision, recall and F-measure, null on a zero denominator.
WITH c AS (
  SELECT k.setup_id, k.c AS class,
         count(d.label) FILTER (WHERE d.label = k.c AND d.prediction = k.c) AS tp,
         count(d.label) FILTER (WHERE d.label <> k.c AND d.prediction = k.c) AS fp,
         count(d.label) FILTER (WHERE d.label = k.c AND d.prediction <> k.c) AS fn
  FROM (SELECT setup_id, c FROM (SELECT DISTINCT setup_id FROM detections WHERE label IS NOT NULL),
        (VALUES (0), (1)) v(c)) k
  LEFT JOIN (SELECT * FROM detections WHERE label IS NOT NULL) d ON d.setup_id = k.setup_id
  GROUP BY k.setup_id, k.c),
r AS (SELECT *, tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall FROM c)
SELECT setup_id, class, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       precision, recall, 2 * precision * recall / NULLIF(precision + recall, 0) AS f_measure
FROM r
