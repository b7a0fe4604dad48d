"""DataFrame -> DataFrame operators over review data."""
