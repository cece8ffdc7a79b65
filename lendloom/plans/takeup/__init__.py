"""Take-up dashboard: the share of offered customers and limits that converted to loans."""
