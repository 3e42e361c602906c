"""Hourly demand forecasting: features, holdouts, models and their evaluation."""
