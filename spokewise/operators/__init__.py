"""Analyses implemented as DataFrame transformations, with thresholds passed as arguments."""
