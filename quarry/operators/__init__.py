"""Relational operators: projection, predicates, joins, aggregates, ordering, table changes."""
