"""Structured Streaming jobs that keep bookings, demand counts and forecasts up to date."""
