"""A Spark data lake for order events: raw JSON ingestion, quality-gated curation and reporting."""
