-- Per setup and normalised attack category: labelled attack flows scored and flagged.
WITH f AS (
  SELECT DISTINCT FLOW_ID, lower(regexp_replace(Attack, '\s+', '', 'g')) AS category FROM netflows)
SELECT d.setup_id, f.category, CAST(count(*) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE d.prediction = 1) AS BIGINT) AS flagged,
       count(*) FILTER (WHERE d.prediction = 1) / count(*) AS recall
FROM detections d JOIN f ON f.FLOW_ID = d.flow_id
WHERE d.source = 'batch' AND d.label = 1
GROUP BY d.setup_id, f.category
