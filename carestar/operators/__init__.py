"""DataFrame operators: cleaning, keys, dimensions, type-2 history, facts, reports and checks."""
