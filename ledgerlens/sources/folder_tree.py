"""A plain folder tree of JSON files, read as a delivery log.

The log has the columns of the landed-file tables, so every scan, extraction and
report takes it in their place.
"""

from __future__ import annotations

import json
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files that one task reads, about, in a tree of very many.
FILES_TOGETHER = 2_000
LISTED_ALONE = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def read_folder_tree(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """One row for each file below ``root``, at any depth, whose name ends in ``suffix``.

    ``path`` is relative to ``root`` and spelled as on disk, ``modified_at`` is
    the file's time of last change, and ``content`` is its whole text, read as
    UTF-8 and unchanged. Broken JSON is passed on as it is. An empty file gives
    an empty text. As everywhere in Spark, files and folders whose names begin
    with a dot or an underscore are not seen. ``root`` can be in any store that Spark reads.
    """
    context = spark.sparkContext
    jvm = context._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(context._jsc.hadoopConfiguration())
    base = store.makeQualified(folder)
    # the tree is listed as it is loaded, and by one process alone unless some folder has more subfolders than this setting
    usual = spark.conf.get(LISTED_ALONE)
    spark.conf.set(LISTED_ALONE, "8")
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    finally:
        spark.conf.set(LISTED_ALONE, usual)
    # all names cross over from the JVM as one text, which is much faster than one by one
    names = json.loads(jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(files._jdf.inputFiles()))
    top = len(base.toUri().getPath().rstrip("/")) + 1
    listed = pa.array([path[top:] for path in (unquote(urlsplit(name).path) for name in names) if path.endswith(suffix)], pa.string())
    listed = spark.createDataFrame(pa.table({"path": listed}))
    # Spark gives a task only a few small files, which take less time than the task itself
    found = files.where(F.col("path").endswith(suffix)).coalesce(max(4 * context.defaultParallelism, len(names) // FILES_TOGETHER))
    path = F.substr("path", F.lit(len(base.toString().rstrip("/")) + 2)).alias("path")
    log = found.select(path, F.col("modificationTime").alias("modified_at"), F.col("content").cast("string").alias("content"))
    # Spark lists empty files but gives no row for them, so the store is asked for the time of each
    empty = [r.path for r in listed.join(found.select(path), "path", "left_anti").collect()]
    times = [(name, store.getFileStatus(jvm.org.apache.hadoop.fs.Path(f"{base.toString().rstrip('/')}/{name}")).getModificationTime()) for name in empty]
    times = spark.createDataFrame(times, "path STRING, millis LONG")
    return log.unionByName(times.select("path", F.timestamp_millis("millis").alias("modified_at"), F.lit("").alias("content")))
