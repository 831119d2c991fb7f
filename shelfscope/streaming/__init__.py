"""Structured Streaming jobs: incremental weekly, store-day and KPI reports and delivery loading."""
