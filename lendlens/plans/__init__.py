"""DataFrame queries for the dashboard's metrics. Nothing here modifies a stored table."""
