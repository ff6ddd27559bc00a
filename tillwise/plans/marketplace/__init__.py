"""Marketplace analytics: an order-level fact table and customer 360 profiles."""
