"""Sources and sinks: the shop's CSV export, Parquet tables and the scored CSV."""
