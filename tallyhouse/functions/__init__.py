"""Column expressions shared by all jobs: money, dates, keys and business rules."""
