"""Column expressions for parsing, vertex coloring, sketch hashing and high-precision arithmetic."""
