"""Reusable table operators: ranking, domains, percentiles, sketches, quality checks."""
