"""Skew-resistant DataFrame primitives for data with hot keys."""
