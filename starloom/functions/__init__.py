"""Column expressions for review dump fields: dates, text, arrays, JSON, coordinates and opening hours."""
