"""Column expressions: scalar helpers and planar geometry."""
