"""Parquet writes with a staged overwrite that preserves the existing table on failure."""

from pyspark.sql import DataFrame

from hooplake.sources.files import Location

CREATE_MODE = "errorifexists"
OVERWRITE_MODE = "overwrite"
REPLACED = "_replaced"


def write_parquet(df: DataFrame, path: str, mode: str = CREATE_MODE, **options) -> None:
    """Write `df` as Parquet. Unlike Spark's built-in writer, an overwrite does not delete the table first.

    The new table is staged and then swapped in with two renames. The old table stays readable until the swap and is
    untouched if the write fails. Afterwards it is kept under `_replaced` in the same parent folder until your retention
    policy expires it. Object stores rename a folder by copying its files, so write large tables to a new path there.
    """
    target = Location(df.sparkSession, path)
    if mode.lower() != OVERWRITE_MODE:
        df.write.parquet(path, mode, **options)
    elif target.exists():
        _replace(target, df, options)
    else:
        df.write.parquet(path, CREATE_MODE, **options)


def _replace(target: Location, df: DataFrame, options: dict) -> None:
    folder = (target.parent / REPLACED).new_folder(target.name)
    staging = folder.location / "new"
    backup = folder.location / "old"
    try:
        df.write.parquet(str(staging), **options)
    except Exception:
        folder.remove()
        raise
    target.move(backup)
    try:
        staging.move(target)
    except Exception:
        backup.move(target)
        raise
