"""Column expressions shared by the jobs: text rules, patterns and common filters."""
