SELECT order_id,
       coalesce(seller_id, 'UNKNOWN_SELLER') AS seller_id,
       freight_value, lead_time_days,
       cents > quantile_cont(cents, 0.75) OVER ()
           AND lead_s > quantile_cont(lead_s, 0.75) OVER () AS expensive_and_slow
FROM {charged_deliveries}
