"""Data-quality jobs that report issues without modifying the data."""
