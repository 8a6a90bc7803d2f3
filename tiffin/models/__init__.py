"""Predictive models for planning and marketing. Each is evaluated on data later than its training data."""
