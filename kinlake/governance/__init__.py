"""Raw data governance: data quality, cross-store consistency, type inference and user data erasure."""
