"""DataFrame operators. They perform no I/O other than reading and writing scratch tables."""
