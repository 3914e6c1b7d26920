WITH keyed AS (
    SELECT
        *,
        lower(strip_accents(payment_type)) AS payment_key,
        sum(trips) OVER (PARTITION BY payment_type) AS spelling_trips
    FROM {{rebuild_payment_kpis}}
),
labelled AS (
    SELECT * REPLACE (first(payment_type) OVER (
        PARTITION BY payment_key ORDER BY spelling_trips DESC, payment_type) AS payment_type)
    FROM keyed
)
SELECT
    dt, payment_key, payment_type,
    sum(trips)::BIGINT AS trips,
    sum(revenue_total)::DECIMAL(18,2) AS revenue_total
FROM labelled
GROUP BY ALL
