"""Streaming ingestion and refresh jobs with exactly-once results under restarts."""
