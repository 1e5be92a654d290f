"""Models learned from stored loans: outcomes, funding times, segments, recommendations and forecasts."""
