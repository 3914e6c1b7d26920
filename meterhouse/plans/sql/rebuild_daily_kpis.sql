WITH staged AS (SELECT * FROM stg_trips)
SELECT * FROM {{daily_kpi_rows}}
