"""Column expressions built from Spark built-ins, so they run inside whole-stage codegen."""
