"""DataFrame operators of the analytics engine, grouped by concern."""
