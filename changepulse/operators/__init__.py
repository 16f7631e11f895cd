"""DataFrame operators of the change-feed statistics jobs."""
