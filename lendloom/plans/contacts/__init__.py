"""Borrower contact logs (collection calls and push reminders) and their daily monitoring."""
