SELECT * FROM {fact_deliveries_build}
