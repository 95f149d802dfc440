"""Hourly rental demand: features, models, forecasts and their evaluation."""
