"""DataFrame operators: aggregates and map/reduce, joins, ordering and
positions, quantiles, rolling windows, sampling, estimators, matrices and
support-vector classification."""
