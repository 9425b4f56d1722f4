"""PySpark pipelines that load basketball box score CSVs into a data lake and build an analysis table and metrics."""

__version__ = "0.1.0"
