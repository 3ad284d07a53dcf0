"""Structured Streaming forms of line ingestion, first purchases and monthly cohort revenue."""
