-- The flow table as stored.
SELECT * FROM netflows
