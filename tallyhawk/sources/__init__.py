"""Sources and sinks: declared-schema table readers, the watch list, landing
the relational source into Parquet, and the dated CSV snapshot."""
