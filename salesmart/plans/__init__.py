"""Jobs that load, normalise, maintain and publish tables."""
