"""DataFrame operators of the returns analytics, grouped by purpose."""
