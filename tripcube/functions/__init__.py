"""Column expressions and aggregate helpers shared by cubes and questions."""
