SELECT *, count(*) AS copies FROM polls GROUP BY ALL
