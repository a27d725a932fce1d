"""DataFrame-to-DataFrame operators: star schema, reports, checks, text and search."""
