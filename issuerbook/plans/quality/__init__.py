"""Data quality checks on deliveries: rejected records, missing data, restatements and inconsistencies."""
