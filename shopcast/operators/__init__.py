"""Row-level operators: filters, roll-ups, joins, top-1 per pair, ordering."""
