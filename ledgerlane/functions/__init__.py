"""Column expressions shared by the operators: time, parsing and formatting."""
