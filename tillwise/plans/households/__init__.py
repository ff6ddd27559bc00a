"""Feature engineering and segmentation for marketing campaign households."""
