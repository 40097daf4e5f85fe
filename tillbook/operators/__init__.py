"""Reusable DataFrame operators for reports, jobs and streams."""
