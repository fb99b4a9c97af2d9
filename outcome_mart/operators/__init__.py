"""Generic DataFrame operators: keys, integrity checks, joins and aggregates."""
