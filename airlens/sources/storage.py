"""Writing result tables and finding a shared folder for them.

Jobs that store results use the cluster's shared checkpoint folder
(`spark.checkpoint.dir`) so every executor sees the same files; a local
session without one gets a temporary folder. Every run writes into a new
subfolder and never removes anything it did not create.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.schema import CLEAN_SCHEMA


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session, set to a temporary one only for local sessions."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="airlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{shared_folder(spark)}/airlens/{job}/{uuid.uuid4().hex}"


# Quotes inside quoted text are doubled, and spaces around text are kept. A null
# is an empty field and an empty text a quoted one; the reader tells them apart
# only if its own mark for null is a text that no field holds.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = CSV_WRITE | {"nullValue": "\0", "multiLine": True, "inferSchema": False}
# A line that is a record by itself: some text, its fields plain or else quoted whole.
_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
WHOLE_LINE = rf"^(?:(?=.*[^\x00-\x20]){_FIELD}(?:,{_FIELD})*+)?\r?\z"
# Most records in a file that is written here, as a file with line breaks inside quotes is read by one task.
FILE_RECORDS = 500_000


def csv_reading(spark: SparkSession, path: str) -> dict:
    """Options to read the CSV at `path`.

    Spark reads a file in one task if records may go on over several lines. If every
    line is a record by itself, as is mostly so, large files are split among tasks.
    """
    lines = spark.read.text(path, lineSep="\n")
    return CSV_READ | {"multiLine": not lines.where(~F.col("value").rlike(WHOLE_LINE)).isEmpty()}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write comma-separated text with a header into a new folder; fail if it exists.

    Parts are written in parallel; `single_file` gathers them into one part,
    which funnels the whole table through one task, so use it only for
    small extracts.
    """
    writer = (df.coalesce(1) if single_file else df).write.mode("errorifexists").options(**CSV_WRITE)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", FILE_RECORDS)
    writer.csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned readings written by write_csv, bound by header name and typed."""
    text = spark.read.options(**csv_reading(spark, path)).csv(path)
    typed = []
    for field in CLEAN_SCHEMA.split(","):
        name, kind = field.split()
        typed.append(text[name].cast(kind).alias(name))
    return text.select(*typed)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    """Write Parquet into a new folder; fail if it exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a finished Spark write (its _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so it works for any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)

