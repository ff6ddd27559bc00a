"""Feature preparation, models, tuning and evaluation, using MLlib implementations where available."""
