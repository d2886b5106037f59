"""Column expressions used by the operators: racing rules, geometry and arithmetic."""
