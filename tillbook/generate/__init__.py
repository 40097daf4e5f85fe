"""Deterministic synthetic data generation at any scale."""
