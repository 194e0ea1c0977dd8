"""File-system steps on the cluster's file system (through Spark's Hadoop client).

Publishing needs single named files and atomic replacement, which Spark's
folder writers do not give; these helpers rename the one part file a
single-partition write produced into its published name.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    return _path(spark, p).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    return bool(_fs(spark, p).exists(_path(spark, p)))


def mkdirs(spark: SparkSession, p: str) -> None:
    _fs(spark, p).mkdirs(_path(spark, p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    if not exists(spark, folder):
        return []
    return sorted(str(s.getPath().getName()) for s in _fs(spark, folder).listStatus(_path(spark, folder)))


def file_paths(df: DataFrame) -> list[str]:
    """The files that a DataFrame reads, in order and as readers take them (``inputFiles`` escapes spaces)."""
    return sorted(map(unquote, df.inputFiles()))


def single_part_file(spark: SparkSession, folder: str, suffix: str = ".csv") -> str:
    """The one data file a single-partition write left in ``folder``."""
    parts = [n for n in list_names(spark, folder) if n.startswith("part-") and n.endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {parts}")
    return f"{folder.rstrip('/')}/{parts[0]}"


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename, replacing a previous ``dst`` atomically."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dst_path = _path(spark, dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    mkdirs(spark, str(dst_path.getParent()))
    fc.rename(_path(spark, src), dst_path, opts)


def rename_if_absent(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` unless ``dst`` exists; never overwrites. True if moved."""
    if exists(spark, dst):
        return False
    mkdirs(spark, str(_path(spark, dst).getParent()))
    return bool(_fs(spark, dst).rename(_path(spark, src), _path(spark, dst)))


def remove_own(spark: SparkSession, p: str) -> None:
    """Remove a staging folder this job created in the same run."""
    _fs(spark, p).delete(_path(spark, p), True)
