"""Management and audit analyses computed from the cleansed tables."""
