"""Column expressions and skew-safe DataFrame building blocks shared by the
operators."""
