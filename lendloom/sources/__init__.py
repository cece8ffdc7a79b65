"""Readers for raw warehouse tables and storage for job output tables."""
