"""Write-once, per-batch append and upsert sinks for result tables."""
