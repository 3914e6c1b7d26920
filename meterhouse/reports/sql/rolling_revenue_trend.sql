WITH spans AS (
    SELECT
        dt, revenue_total,
        (sum(trips) OVER week)::BIGINT AS trips_7d,
        (sum(revenue_total) OVER week)::DECIMAL(18,2) AS revenue_7d,
        (sum(revenue_total) OVER four_weeks)::DECIMAL(18,2) AS revenue_28d,
        (sum(revenue_total) OVER this_month)::DECIMAL(18,2) AS revenue_mtd,
        sum(revenue_total) OVER week_before AS earlier
    FROM {{executive_daily_trend}}
    WINDOW
        week AS (ORDER BY dt RANGE INTERVAL 6 DAY PRECEDING),
        four_weeks AS (ORDER BY dt RANGE INTERVAL 27 DAY PRECEDING),
        this_month AS (PARTITION BY date_trunc('month', dt) ORDER BY dt),
        week_before AS (
            ORDER BY dt RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
)
SELECT * EXCLUDE (earlier), if(earlier > 0, (revenue_7d - earlier) / earlier, NULL) AS week_growth
FROM spans
