"""DataFrame -> DataFrame building blocks: contracts, features, ordering, metrics, requests."""
