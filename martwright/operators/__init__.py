"""DataFrame operators: cleaning, typing, ranking and skew-safe building blocks."""
