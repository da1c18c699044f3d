"""Column-valued building blocks.  Everything here is a native Spark expression, so it stays
inside whole-stage code generation; nothing calls back into Python per row."""
