"""Storage-agnostic DataFrame operators: filters, joins, ranking, graph algorithms and solvers."""
