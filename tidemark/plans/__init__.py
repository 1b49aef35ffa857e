"""Maintenance plans: what a run must do for each policy, and carrying it out."""
