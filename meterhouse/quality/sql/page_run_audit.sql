WITH pages AS (
    SELECT
        run_id, page_offset, page_id,
        len(records) AS size,
        [record ->> 'trip_id' FOR record IN records] AS ids,
        page_offset > lag(page_offset + page_limit, 1, 0) OVER (
            PARTITION BY run_id ORDER BY page_offset, page_id) AS after_gap
    FROM {{good_pages}}
)
SELECT
    run_id,
    count(*) AS pages,
    count(*) - count(size) AS bad_pages,
    coalesce(sum(size), 0)::BIGINT AS records,
    (list_count(flatten(list(ids))) - list_unique(flatten(list(ids))))::BIGINT AS repeated_records,
    count(*) FILTER (after_gap) AS gaps,
    CASE
        WHEN bad_pages > 0 THEN 'failed'
        WHEN gaps > 0 THEN 'gap'
        WHEN last(size ORDER BY page_offset, page_id) > 0 THEN 'unfinished'
        ELSE 'complete'
    END AS outcome
FROM pages
GROUP BY run_id
