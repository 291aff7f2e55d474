"""Customer impact of late deliveries: review scores, retention and affected buyer counts."""
