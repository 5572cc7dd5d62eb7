"""Table-level operators: nesting, statistics, key matching, checks, reports."""
