-- Per setup: support-weighted F1 over the labels that occur.
WITH d AS (SELECT * FROM detections WHERE label IS NOT NULL),
n AS (SELECT setup_id, count(*) AS n FROM d GROUP BY setup_id),
c AS (
  SELECT d.setup_id, k.c,
         count(*) FILTER (WHERE d.label = k.c AND d.prediction = k.c) AS tp,
         count(*) FILTER (WHERE d.label <> k.c AND d.prediction = k.c) AS fp,
         count(*) FILTER (WHERE d.label = k.c AND d.prediction <> k.c) AS fn,
         count(*) FILTER (WHERE d.label = k.c) AS support
  FROM d, (VALUES (0), (1)) k(c)
  GROUP BY d.setup_id, k.c),
r AS (
  SELECT c.setup_id, c.support / n.n AS w,
         coalesce(tp / NULLIF(tp + fp, 0), 0) AS p,
         coalesce(tp / NULLIF(tp + fn, 0), 0) AS r
  FROM c JOIN n USING (setup_id)
  WHERE c.support > 0)
SELECT setup_id, sum(w * coalesce(2 * p * r / NULLIF(p + r, 0), 0)) AS f1
FROM r
GROUP BY setup_id
