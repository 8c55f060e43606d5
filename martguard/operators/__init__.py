"""DataFrame operators: diagnosis, classification, gates, conforming, log analysis, joins."""
