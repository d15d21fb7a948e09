"""Predictive models. Each avoids target leakage with either a time-based split or cross-fitting."""
