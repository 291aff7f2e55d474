"""Predict whether a delivery will be late from its origin, destination and purchase hour."""
