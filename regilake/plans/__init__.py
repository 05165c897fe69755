"""Composite jobs: layer conversions, one month end to end, backfills."""
