"""Column expressions: timestamp arithmetic, geospatial helpers, exact rounding, labels and text."""
