"""DataFrame -> DataFrame operators: joins, aggregates, windows, curation and checks."""
