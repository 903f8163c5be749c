"""Reading, validating and writing the service's tables."""
