SELECT
    company,
    (row_number() OVER ranking)::INTEGER AS revenue_rank,
    trips,
    revenue_total,
    revenue_total / nullif(sum(revenue_total) OVER (), 0) AS market_share,
    sum(revenue_total) OVER ranking / nullif(sum(revenue_total) OVER (), 0) AS cumulative_share
FROM {{company_scorecard}}
WINDOW ranking AS (ORDER BY revenue_total DESC NULLS LAST, company NULLS LAST)
