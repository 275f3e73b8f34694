"""Relational operators: version ranking, matching joins, percentiles, checks."""
