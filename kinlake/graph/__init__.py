"""User graph maintenance, pattern matching and graph algorithms, implemented as joins and aggregations."""
