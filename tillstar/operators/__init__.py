"""Domain-independent distributed operators: skew-resistant joins, global ordering, quantiles and clustering."""
