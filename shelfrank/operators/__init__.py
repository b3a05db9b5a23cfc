"""DataFrame transformations. They only write scratch tables; ``jobs`` persists the outputs."""
