WITH staged AS {{ingest_incremental}}
SELECT * FROM {{daily_kpi_rows}}
