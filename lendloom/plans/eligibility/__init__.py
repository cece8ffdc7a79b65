"""Take-up modelling data: eligible offers joined to facilities by national ID, and model features."""
