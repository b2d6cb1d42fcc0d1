-- Flows whose seeded key hash falls below 0.2 of the hash range.
SELECT * FROM netflows
WHERE CAST('0x' || substr(md5('42:' || CAST(FLOW_ID AS VARCHAR)), 1, 8) AS BIGINT) < 0.2 * 4294967296
