"""Column-level building blocks: JSON payload access and rate arithmetic."""
