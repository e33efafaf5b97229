"""Writers: new output folders, never overwriting an input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.errors import TargetExists


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_new_folder(target: str, frames: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
                     fmt: str = "parquet") -> None:
    """Write each frame to ``target/<name>``; refuse when ``target`` already exists."""
    if not frames:
        return
    spark = next(iter(frames.values())).sparkSession
    if path_exists(spark, target):
        raise TargetExists(f"{target} already exists; outputs always go to a new folder")
    for name, df in frames.items():
        writer = df.write.mode("errorifexists").format(fmt)
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(f"{target.rstrip('/')}/{name}")


def stored(target: str, frames: dict[str, DataFrame],
           partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write the frames like ``write_new_folder``; return the written copies under the same names."""
    write_new_folder(target, frames, partition_by)
    return {name: df.sparkSession.read.schema(df.schema).parquet(f"{target.rstrip('/')}/{name}").select(*df.columns)
            for name, df in frames.items()}
