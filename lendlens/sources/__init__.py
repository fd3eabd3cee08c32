"""Table readers and writers for the warehouse, the landing zone and databases."""
