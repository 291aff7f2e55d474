"""The star schema: the delivery fact table and its three dimensions."""
