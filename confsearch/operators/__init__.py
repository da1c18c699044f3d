"""Table operators of a configuration search."""
