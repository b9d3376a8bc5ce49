"""Column expressions. None of them starts a job."""
