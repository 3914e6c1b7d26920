"""Fare, duration, tipping, demand and anomaly models trained on historical trips."""
