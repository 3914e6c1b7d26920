SELECT * FROM {{rebuild_hourly_kpis}}
