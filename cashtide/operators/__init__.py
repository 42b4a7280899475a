"""DataFrame transformations that operate on the entire ATM fleet."""
