"""DataFrame → DataFrame operators: dedupe, clean, derive, version, join, check."""
