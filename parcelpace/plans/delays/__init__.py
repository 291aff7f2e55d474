"""Delay rates by location and time, and attribution of delays to sellers or carriers."""
