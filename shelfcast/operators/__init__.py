"""Reusable DataFrame operators: latest row per key, dense daily series,
trailing statistics, as-of attachment, distributed quantiles and upserts."""
