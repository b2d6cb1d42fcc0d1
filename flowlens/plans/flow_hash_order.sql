-- Every flow's position when ordered by seeded key hash, then key.
SELECT CAST(row_number() OVER (
         ORDER BY CAST('0x' || substr(md5('42:' || CAST(FLOW_ID AS VARCHAR)), 1, 8) AS BIGINT), FLOW_ID
       ) - 1 AS BIGINT) AS position,
       FLOW_ID
FROM netflows
