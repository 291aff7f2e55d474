WITH durations AS (
    SELECT delivery_duration_days::DOUBLE AS d,
           min(d) OVER () AS least_d,
           max(d) OVER () - least_d AS span,
           count(*) OVER () AS n,
           stddev_samp(d) OVER () * pow(n, -0.2) AS h
    FROM {order_calendar_durations}
), kernels AS (
    SELECT i::INTEGER AS i,
           least_d + i * span / 199 AS x,
           exp(-pow((x - d) / h, 2) / 2) / (n * h * sqrt(2 * pi())) AS kernel
    FROM (SELECT *, unnest(range(200)) AS i FROM durations WHERE span > 0)
)
SELECT i, x, CASE WHEN sum(kernel) < 1e-12 THEN 0 ELSE sum(kernel) END AS density
FROM kernels
GROUP BY 1, 2
