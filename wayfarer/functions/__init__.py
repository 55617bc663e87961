"""Column expressions: null-safe arithmetic, period labels and display labels."""
