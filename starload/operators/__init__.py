"""DataFrame operators: ordering, cleaning, validation, dimensions and checks."""
