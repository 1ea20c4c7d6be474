"""Column expressions shared by the operators (JSON fields, cleaning, ranking)."""
