"""Structured Streaming jobs: monthly totals kept current, daily arrivals, incremental extract loading."""
