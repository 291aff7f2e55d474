WITH months AS (
    FROM {monthly_delay_trend}
)
SELECT m.*,
       (SELECT 100 * sum(n_delayed) / sum(n_orders)
        FROM months earlier
        WHERE earlier.purchase_month > m.purchase_month - 100
          AND earlier.purchase_month <= m.purchase_month) AS trailing_year_rate_pct,
       (SELECT delay_rate_pct
        FROM months earlier
        WHERE earlier.purchase_month = m.purchase_month - 100) AS year_earlier_rate_pct
FROM months m
