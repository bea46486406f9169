"""Jobs of (spark, folder): read the stored tables and return one result."""
