"""Column functions: tokens, bounded strings, PGN tags, result classes, float32 ratios."""
