WITH split AS (
    SELECT message_id, created_at AS sent,
           regexp_extract(created_at,
                          '^(\d{4}-\d\d-\d\d[T ](\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
                          ['stamp', 'hour', 'sign', 'zone_hours', 'zone_minutes']) AS part
    FROM new_customers
), parsed AS (
    SELECT *, try_cast(part.stamp AS TIMESTAMP) AS stamp,
           coalesce(60 * try_cast(part.zone_hours AS INTEGER) + try_cast(part.zone_minutes AS INTEGER), 0)
               AS minutes
    FROM split
)
SELECT message_id,
       CASE WHEN year(stamp) BETWEEN 1900 AND 2999 AND part.hour < '24'
                 AND minutes <= 18 * 60 AND part.zone_minutes < '60'
            THEN stamp - to_minutes(if(part.sign = '-', -minutes, minutes)) END AS created_at,
       CASE WHEN sent IS NULL THEN 'missing' WHEN created_at IS NULL THEN 'unreadable' ELSE 'ok' END
           AS outcome
FROM parsed
