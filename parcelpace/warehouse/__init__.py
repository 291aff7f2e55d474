"""Star schema tables and the batch jobs that load and refresh them."""
