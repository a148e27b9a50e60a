"""Jobs: load tables, run operators, write and publish results."""
