WITH months AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS month_start,
        count(DISTINCT trip_date)::INTEGER AS active_days,
        count(*) AS trips,
        sum(trip_total)::DECIMAL(18,2) AS revenue_total
    FROM {{rebuild_fact_trips}}
    GROUP BY month_start
)
SELECT
    this.*,
    prev.trips AS prev_trips,
    prev.revenue_total AS prev_revenue,
    (this.trips - prev_trips) / prev_trips AS trips_growth,
    if(prev_revenue > 0, (this.revenue_total - prev_revenue) / prev_revenue, NULL) AS revenue_growth
FROM months AS this
LEFT JOIN months AS prev ON prev.month_start = this.month_start - INTERVAL 1 MONTH
