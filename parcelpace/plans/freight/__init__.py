"""Freight spend, reconciliation, and analysis of cost versus delivery speed."""
