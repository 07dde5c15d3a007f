"""Analytics on the log and stored tables: data quality, traffic patterns and models."""
