"""Column-level building blocks: exact rounding, report measures and labels."""
