"""Column expressions. All are built from Spark's own functions, so they stay
inside whole-stage code generation; the one exception is Unicode
normalisation, which Spark lacks and which is applied to distinct keys only."""
