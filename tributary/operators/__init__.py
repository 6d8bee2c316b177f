"""Schema-agnostic DataFrame operators: quality rules, merges, keys, joins, selection."""
