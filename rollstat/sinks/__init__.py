"""Writers: partitioned JSON and Parquet tables, and the search-index bulk writer."""
