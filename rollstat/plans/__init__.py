"""End-to-end jobs.  Each query function takes ``(spark, warehouse)`` and returns a DataFrame."""
