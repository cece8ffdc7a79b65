"""The enriched offer tables, published as date-partitioned catalog tables for dashboards and SQL users."""
