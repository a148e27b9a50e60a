"""DataFrame-to-DataFrame operators: each takes typed tables and parameters and returns a lazy plan."""
