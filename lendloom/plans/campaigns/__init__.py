"""Underwriting whitelists and the attribution of offers to campaigns."""
