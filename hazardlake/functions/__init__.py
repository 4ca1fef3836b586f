"""Column expressions used by the operators: times, places, grades, coordinates, renderings."""
