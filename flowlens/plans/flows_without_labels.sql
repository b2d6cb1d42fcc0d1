-- The flow table without its label columns.
SELECT * EXCLUDE (Label, Attack) FROM netflows
