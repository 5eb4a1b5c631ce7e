"""Structured Streaming jobs that process all new data since their last run, then stop."""
