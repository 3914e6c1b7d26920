WITH earners AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS month_start,
        pickup_community_area AS community_area,
        company,
        sum(trip_total) AS revenue
    FROM {{rebuild_fact_trips}}
    WHERE pickup_community_area IS NOT NULL AND company IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
),
shares AS (
    SELECT *, revenue / sum(revenue) OVER (PARTITION BY month_start, community_area) AS share
    FROM earners
)
SELECT
    month_start, community_area,
    count(*) AS companies,
    sum(revenue)::DECIMAL(18,2) AS revenue_total,
    first(company ORDER BY revenue DESC, company) AS leader,
    max(share) AS leader_share,
    list_sum(max(share, 3)) AS top3_share,
    sum(share * share) AS hhi
FROM shares
GROUP BY month_start, community_area
