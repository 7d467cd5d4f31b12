"""A table folder that keeps every committed version.

Each write goes to a new `version=N` subfolder of the table root; a version
counts as committed once Spark's job commit has left its _SUCCESS marker.
Readers take the highest committed version, so a failed or interrupted
write is never seen, and a rewrite reads one version while writing the
next. Old versions stay for audit; nothing is removed.
"""

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list:
    """Numbers of the subfolders of root named prefix and number, ascending."""
    fs, hroot, _ = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hroot) if status.isDirectory()]
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))


def committed_versions(spark: SparkSession, root: str) -> list:
    """Version numbers under root whose write finished, ascending."""
    return [n for n in numbered_folders(spark, root, _PREFIX) if _taken(spark, f"{version_path(root, n)}/_SUCCESS")]


def version_path(root: str, version: int) -> str:
    """Folder of one version of a table."""
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def current_version(spark: SparkSession, root: str):
    """The highest committed version, or None."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the highest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, version))


def _taken(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def write_next(df: DataFrame, root: str, version: int = None) -> int:
    """Write `df` as a new version and return its number; nothing is deleted.

    Without `version`, the next number whose folder is still free is used,
    so a folder left by an interrupted write is skipped, not removed. With
    an explicit `version` (a retried step that must produce version N), a
    committed N is kept as it is, since the step computes the same rows.
    """
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, root)
        version = versions[-1] + 1 if versions else 0
        while _taken(spark, version_path(root, version)):
            version += 1
    elif version in committed_versions(spark, root):
        return version
    df.write.mode("errorifexists" if not _taken(spark, version_path(root, version)) else "overwrite").parquet(
        version_path(root, version))
    return version
