"""Leaderboards, distributions, trends and time series built from the store and raw inputs."""
