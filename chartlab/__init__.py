"""Music-chart ingestion, enrichment and analytics on Apache Spark."""
