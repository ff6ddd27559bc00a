"""Churn prediction for the online shop: point-in-time features, next-month labels and models."""
