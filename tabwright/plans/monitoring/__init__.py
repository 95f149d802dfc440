"""Monitoring reports on production models' prediction logs and input tables."""
