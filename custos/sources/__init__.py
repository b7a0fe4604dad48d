"""Reading inputs and writing outputs: Parquet tables, the day-partitioned store, CSV."""
