"""Domain-independent Spark utilities: scratch storage, joins, ordering and Arrow batches."""
