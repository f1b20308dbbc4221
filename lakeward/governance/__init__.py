"""DataFrame transformations for catalog, lineage, data quality and policy logic."""
