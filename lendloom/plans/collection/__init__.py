"""Collection study: contact effort on new loans and their first-month repayment outcomes."""
