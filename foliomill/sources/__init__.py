"""Sources and sinks: Parquet datasets, folders of files, PDF output and catalog tables."""
