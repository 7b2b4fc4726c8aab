"""Operators for preparing language-model training data: each works on a
table of texts (or vectors) and returns a DataFrame. Nothing else in the
library depends on this package."""
