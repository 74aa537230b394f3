"""Table-agnostic DataFrame operators: quality reports, keys, counts, typing, weather, lineage, graphs."""
