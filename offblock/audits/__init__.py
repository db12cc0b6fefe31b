"""Read-only data quality audits that measure the data a load would drop or corrupt."""
