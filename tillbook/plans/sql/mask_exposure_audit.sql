WITH signups AS {masked_signups}, contacts AS (
    SELECT 'email' AS column_name, email AS value, masked_email AS mask FROM signups
    UNION
    SELECT 'phone_number', phone_number, masked_phone FROM signups
)
SELECT column_name, count(value) AS clear_values, count(DISTINCT mask) AS masks,
       count(*) FILTER (alike = 1) AS singled_out, coalesce(max(alike), 0) AS largest_group,
       count(*) FILTER (value = mask) AS unchanged
FROM (VALUES ('email'), ('phone_number')) AS audited (column_name)
LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY column_name, mask) AS alike FROM contacts)
     USING (column_name)
GROUP BY column_name
