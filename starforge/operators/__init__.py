"""Table-level operators composed from DataFrame primitives."""
