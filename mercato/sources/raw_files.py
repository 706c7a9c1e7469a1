"""Raw CSV drops: file listing, the manifest of chosen files, and loading into bronze.

Listing a folder touches file-system metadata only (as Spark's own file index does);
file contents are read by executors.  Row counts come from ``observe`` on the write
itself, so loading a table scans it once.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.names import table_name_from_file
from mercato.session import scratch_path
from mercato.sources.entities import ENTITIES, candidate_files
from mercato.sources.files import file_system
from mercato.sources.storage import table_overwrite

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("folder", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])


class MissingRawFileError(RuntimeError):
    """A landing folder lacks an entity file under every accepted name."""


def list_files(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """Files under ``root`` as ``(path, file_name, folder, size_bytes, modified_at)``;
    ``folder`` is the parent folder relative to ``root`` ('' for top-level files).
    Empty files and names starting with ``_`` or ``.`` are listed too.  A top-level folder whose name
    ends in ``.csv`` holds the parts of one file and is listed as such, unless ``recursive``."""
    fs, jroot = file_system(spark, root)
    base = fs.makeQualified(jroot).toString().rstrip("/")
    it = fs.listFiles(jroot, recursive)
    found, rows = [], []
    while it.hasNext():
        found.append(it.next())
    sizes = {st.getPath().toString(): int(st.getLen()) for st in found}
    if not recursive:
        for st in fs.listStatus(jroot):
            if st.isDirectory() and st.getPath().getName().endswith(".csv"):
                found.append(st)
                sizes[st.getPath().toString()] = int(fs.getContentSummary(st.getPath()).getLength())
    for st in found:
        full = st.getPath().toString()
        rel = full[len(base):].lstrip("/")
        folder = rel.rsplit("/", 1)[0] if "/" in rel else ""
        rows.append((rel, st.getPath().getName(), folder, sizes[full],
                     dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc)
                     .replace(tzinfo=None)))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def raw_manifest(listing: DataFrame, run_time: dt.datetime,
                 entities=ENTITIES) -> DataFrame:
    """Per (folder, entity): the file to load, ``<entity>.csv`` first, else
    ``mkt_<entity>_dataset.csv``; NULL when neither exists.  Names match exactly."""
    ents = F.array(*[F.lit(e) for e in entities])
    slots = listing.select("folder").distinct().select("folder", F.explode(ents).alias("entity"))
    ranked = (listing.select("folder", "file_name", "path", "size_bytes",
                             F.explode(ents).alias("entity"))
              .withColumn("_rank",
                          F.when(F.col("file_name") == F.concat(F.col("entity"), F.lit(".csv")), 0)
                          .when(F.col("file_name") == F.concat(F.lit("mkt_"), F.col("entity"),
                                                               F.lit("_dataset.csv")), 1))
              .where(F.col("_rank").isNotNull()))
    chosen = ranked.groupBy("folder", "entity").agg(
        F.min_by(F.struct("file_name", "path", "size_bytes"), "_rank").alias("_c"))
    return (slots.join(chosen, ["folder", "entity"], "left")
            .select("folder", "entity", F.col("_c.file_name").alias("source_file"),
                    F.col("_c.path").alias("path"), F.col("_c.size_bytes").alias("size_bytes"),
                    F.lit(run_time.isoformat()).alias("generated_at")))


def write_manifest(manifest: DataFrame, path: str, per_folder: bool = True) -> None:
    """Write the manifest as JSON lines, one sub-folder per landing folder (or, for a
    single raw folder, one JSON dataset)."""
    if per_folder:
        manifest.write.mode("overwrite").partitionBy("folder").json(path)
    else:
        manifest.drop("folder").coalesce(1).write.mode("overwrite").json(path)


def require_complete(manifest: DataFrame) -> None:
    """Fail when any entity has no file, naming both accepted names (the check reads
    at most one row per folder and entity)."""
    missing = manifest.where(F.col("source_file").isNull()).select("folder", "entity").collect()
    missing = [(r.folder or ".", r.entity) for r in missing]
    if manifest.isEmpty():  # a folder without any file
        missing = [(".", entity) for entity in ENTITIES]
    if missing:
        lines = [f"{folder}: {entity} (expected {' or '.join(candidate_files(entity))})"
                 for folder, entity in missing]
        raise MissingRawFileError("raw files missing:\n  " + "\n  ".join(lines))


def readable_path(spark: SparkSession, folder: str, name: str) -> str:
    """A path under which Spark reads exactly this file: glob characters are escaped, and a
    file with a hidden name (``_`` or ``.`` first) is copied to the shared folder."""
    if name[0] in "_.":
        fs, source = file_system(spark, os.path.join(folder, name))
        folder, name = scratch_path(spark, "visible"), f"file{name}"
        to, target = file_system(spark, os.path.join(folder, name))
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            fs, source, to, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    return os.path.join(folder, re.sub(r"([\\{}\[\]*?])", r"\\\1", name))


def read_raw_csv(spark: SparkSession, path: str, infer: bool = False, delimiter: str = ",",
                 multi_line: bool = False) -> DataFrame:
    """A headered CSV file.  Values stay text unless ``infer``; quotes are doubled
    inside quoted fields; a malformed row fails the read.  ``multi_line`` allows
    quoted line breaks at the cost of reading each file in one task."""
    return (spark.read.option("header", True).option("inferSchema", infer)
            .option("escape", '"').option("sep", delimiter).option("mode", "FAILFAST")
            .option("multiLine", multi_line).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def bronze_lineage(df: DataFrame, file_name: str, at: dt.datetime) -> DataFrame:
    """All rows and columns plus ``ingestion_timestamp`` (one value per table) and
    ``source_file`` (the file's base name)."""
    return df.withColumns({"ingestion_timestamp": F.lit(at).cast("timestamp_ntz"),
                           "source_file": F.lit(file_name)})


def load_bronze_table(spark: SparkSession, path: str, lake_dir: str, table: str,
                      at: dt.datetime, before_write: Callable[[], None] = lambda: None) -> int:
    """Load one raw CSV into bronze table ``table``; returns the rows written."""
    obs = Observation(f"bronze_{table}")
    df = bronze_lineage(read_raw_csv(spark, path), os.path.basename(path), at)
    table_overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), lake_dir, "bronze", table,
                    before_write=before_write)
    return int(obs.get["rows"])


def bronze_ingest(spark: SparkSession, raw_dir: str, lake_dir: str, at: dt.datetime,
                  manifest: DataFrame | None = None) -> DataFrame:
    """Load the seven entity files of ``raw_dir`` into bronze, replacing earlier
    versions.  Returns ``(table_name, source_file, row_count)`` per entity."""
    if manifest is None:
        manifest = raw_manifest(list_files(spark, raw_dir), at)
    require_complete(manifest)
    chosen = {r.entity: r.source_file for r in manifest.where(F.col("folder") == "").collect()}
    results = []
    for entity in ENTITIES:
        name = chosen[entity]
        rows = load_bronze_table(spark, os.path.join(raw_dir, name), lake_dir, entity, at)
        results.append((entity, name, rows))
    return spark.createDataFrame(results, "table_name string, source_file string, row_count bigint")


def csv_folder_ingest(spark: SparkSession, folder: str, lake_dir: str) -> DataFrame:
    """Load every top-level ``*.csv`` of ``folder`` (in code-point order of name) into
    a bronze table named from the file name, with inferred types; a later file
    replaces an earlier one of the same name.  Returns ``(file, table, rows)``."""
    names = sorted(tuple(r) for r in list_files(spark, folder).where(
        F.col("file_name").endswith(".csv")).select(
            "file_name", table_name_from_file("file_name")).collect())
    if not names:
        raise FileNotFoundError(f"no CSV file in {folder}")
    results = []
    for name, table in names:
        obs = Observation(f"csv_{len(results)}")
        df = read_raw_csv(spark, readable_path(spark, folder, name), infer=True)
        table_overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), lake_dir, "bronze", table)
        results.append((name, table, int(obs.get["rows"])))
    return spark.createDataFrame(results, "file string, table string, rows bigint")


def normalized_table_names(listing: DataFrame) -> DataFrame:
    """For each landed ``*.csv`` file, the table it loads into, and whether it wins
    (is last in code-point order of name) among its folder's files of that table."""
    csv = (listing.where(F.col("file_name").endswith(".csv"))
           .select("folder", "file_name", table_name_from_file("file_name").alias("table_name")))
    last = F.max("file_name").over(Window.partitionBy("folder", "table_name"))
    return csv.withColumn("wins", F.col("file_name") == last)


def raw_manifest_at(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the landing folders listed in the ``landed_files`` table of
    ``folder``, written as JSON per landing folder under a fresh lake folder; returns
    the manifest rows (partition discovery on read-back could retype folder names)."""
    from mercato.plans.pipeline import run_time_now
    from mercato.sources.tables import read_table

    manifest = raw_manifest(read_table(spark, folder, "landed_files"), run_time_now())
    write_manifest(manifest, os.path.join(scratch_path(spark, "lake"), "manifest"))
    return manifest


def normalized_table_names_at(spark: SparkSession, folder: str) -> DataFrame:
    from mercato.sources.tables import read_table

    return normalized_table_names(read_table(spark, folder, "landed_files"))


# Reference SQL: table names of landed CSV files and the winning file per name.
NORMALIZED_TABLE_NAMES_SQL = r"""
WITH f AS (
    SELECT folder, file_name,
           regexp_replace(regexp_replace(regexp_replace(
               lower(regexp_replace(file_name, '\.csv$', '')),
               '[^a-z0-9_]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS n
    FROM landed_files WHERE file_name LIKE '%.csv'
), named AS (
    SELECT folder, file_name,
           CASE WHEN n = '' THEN 'table_data' WHEN regexp_matches(n, '^[0-9]') THEN 't_' || n
                ELSE n END AS table_name
    FROM f
)
SELECT folder, file_name, table_name,
       file_name = MAX(file_name) OVER (PARTITION BY folder, table_name) AS wins
FROM named
"""
