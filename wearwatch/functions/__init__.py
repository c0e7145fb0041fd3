"""Column expressions shared by the operators: parsing, stand-in scores and verdicts."""
