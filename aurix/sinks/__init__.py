"""Writers (appends, partition overwrites, CSV) and tables that outlive a run."""

from aurix.sinks.writers import append_csv, append_parquet, overwrite_partitions

__all__ = ["append_parquet", "append_csv", "overwrite_partitions"]
