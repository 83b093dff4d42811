"""DataFrame transformations: cleaning, features, splits, evaluation, serving and monitoring."""
