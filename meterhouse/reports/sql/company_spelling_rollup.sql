SELECT
    nullif(trim(regexp_replace(lower(strip_accents(company)), '[[:space:]]+', ' ', 'g'), ' '), '')
        AS company_key,
    first(company ORDER BY company IS NULL, trips DESC, company) AS usual_spelling,
    count(company) AS spellings,
    sum(trips)::BIGINT AS trips,
    sum(revenue_total)::DECIMAL(18,2) AS revenue_total
FROM {{company_scorecard}}
GROUP BY company_key
