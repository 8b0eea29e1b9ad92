"""Column expressions and small NumPy routines that run on executors."""
