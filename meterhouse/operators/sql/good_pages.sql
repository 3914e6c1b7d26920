-- Each captured page with its `records`, which are null unless the page is good.
WITH arrays AS (
    SELECT
        * EXCLUDE (body),
        CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
            THEN body END -> '$[*]' AS elements
    FROM api_pages
)
SELECT
    * EXCLUDE (elements),
    CASE WHEN [e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT'] = []
        THEN elements END AS records
FROM arrays
