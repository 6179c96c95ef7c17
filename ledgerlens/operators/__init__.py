"""DataFrame operators: extraction, relational steps, series, statistics and regions."""
