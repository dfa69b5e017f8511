"""Structured Streaming jobs: current-table upserts, weekly totals, seasonal refresh, alerts, validation, CSV lines."""
