"""Table operators: reshaping readings, the keyed landing table and the reports."""
