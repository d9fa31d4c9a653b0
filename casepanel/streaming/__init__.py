"""Structured Streaming jobs that keep the current case table, world totals and city-day
weather up to date as report files arrive."""
