"""Report jobs that compute a set of results in one run and write each as a table."""
