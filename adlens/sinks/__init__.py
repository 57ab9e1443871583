"""Writers for reports, tag records, caches and profile tables."""
