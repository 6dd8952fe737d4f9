"""Batch jobs that load and maintain the store and publish files from it."""
