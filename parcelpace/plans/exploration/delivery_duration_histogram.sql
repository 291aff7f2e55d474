WITH durations AS (
    SELECT delivery_duration_days::BIGINT AS x,
           min(x) OVER () AS least_x,
           max(x) OVER () - least_x AS span
    FROM {order_calendar_durations}
), bins AS (
    SELECT unnest(range(CASE WHEN span = 0 THEN 1 ELSE 50 END))::INTEGER AS bin, least_x, span
    FROM (SELECT DISTINCT least_x, span FROM durations)
), binned AS (
    SELECT x, least((x - least_x) * 50 // greatest(span, 1), 49) AS bin FROM durations
)
SELECT bin,
       least_x + bin * span / 50 AS lo,
       least_x + (bin + 1) * span / 50 AS hi,
       count(x) AS n
FROM bins
LEFT JOIN binned USING (bin)
GROUP BY ALL
