"""Loan offers: the month-end offer base, its current state, and date validation checks."""
