SELECT * FROM ({{dim_timestamps}})
EXCEPT
SELECT * FROM ({{as_of_last_run}} SELECT * FROM ({{dim_timestamps}}))
