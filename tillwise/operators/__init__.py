"""Reusable, skew-tolerant DataFrame operators. None requires an entire group to be processed in a single task."""
