"""DataFrame -> DataFrame operators over samples and rollups."""
