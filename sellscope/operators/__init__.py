"""Composable ``DataFrame -> DataFrame`` steps: cleaning, lineage, alignment, aggregates, series and forecasts."""
