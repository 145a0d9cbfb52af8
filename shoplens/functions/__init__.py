"""Column-level helpers shared by the operators: exact rounding, id parsing
and distributed ranking."""
