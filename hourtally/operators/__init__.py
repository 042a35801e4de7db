"""DataFrame -> DataFrame operators over purchases, rollups and requests."""
