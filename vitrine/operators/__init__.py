"""Reusable DataFrame operators used by the reports."""
