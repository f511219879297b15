"""DataFrame operators: filters, joins, set operations, keys, integrity checks, mutations."""
