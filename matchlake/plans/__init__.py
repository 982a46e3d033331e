"""Jobs that modify a store: loads, the full migration, publishing and maintenance."""
