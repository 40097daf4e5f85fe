"""Forecasting, recommendation and other models trained on order history."""
