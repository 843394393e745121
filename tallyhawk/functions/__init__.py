"""Column-level helpers: time windows, rates and report formatting."""
