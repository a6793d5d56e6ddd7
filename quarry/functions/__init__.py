"""Column-level helpers: every function takes and returns ``Column`` objects,
so they stay inside whole-stage code generation and work on batch and
streaming DataFrames alike."""
