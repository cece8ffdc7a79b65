"""Deposit accounts, transactions and exchange rates."""
