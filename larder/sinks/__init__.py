"""Writers for zone files and catalog tables."""
