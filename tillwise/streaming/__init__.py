"""Streaming tables updated incrementally from click, booking and response files, handling late and duplicate rows."""
