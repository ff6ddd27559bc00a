"""Flight fares: price driver analysis and price prediction models."""
