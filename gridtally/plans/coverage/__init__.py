"""Mobile coverage analyses and data quality checks on coverage deliveries."""
