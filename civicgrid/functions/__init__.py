"""Column expressions: they look at one row and never start a job."""
