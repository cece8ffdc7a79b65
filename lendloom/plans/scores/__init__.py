"""Take-up propensity scores: feed consolidation, validation and cross-tabulation against risk."""
