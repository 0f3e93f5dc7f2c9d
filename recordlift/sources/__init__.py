"""Sources: delimited files and paginated JSON APIs, live or stored."""
