"""General-purpose DataFrame operators, designed to handle heavily skewed keys."""
