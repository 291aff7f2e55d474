"""General-purpose DataFrame operators that never require a key or group to fit in a single task."""
