WITH shares AS (
    SELECT
        month_start, company,
        count(*) AS trips,
        sum(trip_total)::DECIMAL(18,2) AS revenue_total,
        sum(trip_total) / nullif(sum(sum(trip_total)) OVER (PARTITION BY month_start), 0)
            AS market_share
    FROM (SELECT *, date_trunc('month', trip_date)::DATE AS month_start FROM {{rebuild_fact_trips}})
    GROUP BY month_start, company
)
SELECT
    month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY revenue_total DESC, company)::INTEGER
        AS revenue_rank,
    * EXCLUDE (month_start)
FROM shares
WHERE company IS NOT NULL AND revenue_total IS NOT NULL
QUALIFY revenue_rank <= 10
