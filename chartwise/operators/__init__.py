"""DataFrame-to-DataFrame operators: cleaning, aggregation, ordering, sharding."""
