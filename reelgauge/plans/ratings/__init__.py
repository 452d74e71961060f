"""User ratings of films: by far the largest table, and heavily skewed towards a few films."""
