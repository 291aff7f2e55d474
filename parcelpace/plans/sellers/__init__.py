"""Seller performance: processing times and contribution to delivery delays."""
