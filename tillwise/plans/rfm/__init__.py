"""Marketing segmentation of shop customers by recency, frequency and monetary value (RFM)."""
