"""Advertising A/B test comparing the "yes" response rates of the exposed and control arms."""
