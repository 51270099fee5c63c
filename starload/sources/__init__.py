"""Readers for loan feeds, CSV exports, run logs and relational targets."""
