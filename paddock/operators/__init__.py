"""Generic DataFrame operators: filters, joins, windows, set operations,
aggregations and change handling."""
