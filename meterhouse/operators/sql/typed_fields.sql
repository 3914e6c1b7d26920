-- Each row of `untyped` as its `origin` and the trip fields in their stored types.
WITH shaped AS (
    SELECT
        origin, trip_id, payment_type, company,
        regexp_extract(
            regexp_replace(
                COLUMNS('_timestamp$'),
                '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(Z|[+-]\d\d:\d\d)?$', '\1-\2-\3 \4:\5:\6'),
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)'
                || '(?:Z|[+-]\d\d:\d\d)?)?$',
            ['day', 'clock']),
        TRY_CAST(regexp_extract(
            COLUMNS('seconds|miles|area|fare|tips|tolls|extras|total|centroid'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38,20))
    FROM untyped
),
converted AS (
    SELECT
        origin, trip_id, payment_type, company,
        date_trunc('second', INTERVAL 500 MILLISECOND + TRY_CAST(trim(concat_ws(' ',
            COLUMNS('_timestamp$')['day'],
            left(COLUMNS('_timestamp$')['clock'], 10))) AS TIMESTAMP)),
        if(COLUMNS('seconds|area') % 1 = 0, TRY_CAST(COLUMNS('seconds|area') AS INTEGER), NULL),
        TRY_CAST(trip_miles AS DECIMAL(10,3)) AS trip_miles,
        TRY_CAST(COLUMNS('fare|tips|tolls|extras|total') AS DECIMAL(10,2)),
        TRY_CAST(COLUMNS('centroid') AS DECIMAL(10,7))
    FROM shaped
)
SELECT
    origin, trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
    pickup_community_area, dropoff_community_area, payment_type, company,
    fare, tips, tolls, extras, trip_total, COLUMNS('centroid')
FROM converted
