"""Summary reports: data profiles, cleaner comparisons, parameter sweeps and activity time series."""
