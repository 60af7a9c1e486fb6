"""Table readers and writers for source stores, the lake, the warehouse and versioned tables."""
