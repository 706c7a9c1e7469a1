"""Tables that change as a whole, though only some of their files are rewritten.

A table is cut into parts, for example by month.  Each part has two places, ``a`` and ``b``, one of
which is in use.  A write fills the places not in use, then writes a small snapshot file that
says which place of each part counts.  There are two such files, written in turn; the newer complete
one holds.  So a write that stops at any moment leaves the table as it
was, parts that it doesn't touch keep their files, and a table may be computed from its own content.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators.ids import pack_ids, plain_ids
from mercato.sources.files import list_folders, overwrite_text_file, read_text_file

WHOLE = ""
COMPRESSION = "zstd"  # ids of random digits take half the space that they take with Spark's default
PLACE, PART = "_place", "_part"


def _folder(place: str, part: str) -> str:
    return f"{PLACE}={place}" + (f"/{PART}={part}" if part != WHOLE else "")


def read_snapshot(spark: SparkSession, path: str) -> dict | None:
    """``parts``, the place in use of each part, ``schema``, and ``turn``, which counts the writes; None before
    the first write."""
    found = []
    for turn in (0, 1):
        try:
            text = read_text_file(spark, os.path.join(path, f"_snapshot.{turn}"))
            found += [json.loads(text)] if text else []
        except ValueError:  # a write stopped in the middle of it, or is at it
            continue
        except Py4JJavaError as error:
            if "ChecksumException" not in str(error.java_exception):
                raise
    return max(found, key=lambda s: s["turn"], default=None)


def part_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder of each part of the table at ``path``."""
    snapshot = read_snapshot(spark, path) or {"parts": {}}
    return {part: os.path.join(path, _folder(place, part)) for part, place in snapshot["parts"].items()}


def snapshot_scan(spark: SparkSession, path: str, parts: Iterable[str] | None = None) -> DataFrame:
    """The table at ``path``, or only those of its ``parts`` that exist."""
    snapshot = read_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"no table in {path}")
    return _read(spark, path, snapshot, {p: place for p, place in snapshot["parts"].items()
                                         if parts is None or p in set(parts)})


def _read(spark: SparkSession, path: str, snapshot: dict, places: dict[str, str]) -> DataFrame:
    schema = StructType.fromJson(snapshot["schema"])
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, _folder(v, p)) for p, v in places.items()])


def part_names(df: DataFrame, part: Column) -> list[str]:
    """The parts that rows of ``df`` belong to.  There must be few enough to list, such as months."""
    return sorted(r[0] for r in df.select(part.cast("string")).distinct().collect())


def write_parts(df: DataFrame, path: str, part: Column | None = None, touched: Iterable[str] | None = None,
                before_write: Callable[[], None] = lambda: None) -> None:
    """Replace the table at ``path`` with ``df``, or only the parts named by ``touched``, of which ``df``
    holds all rows; a touched part without rows goes.  ``part`` gives a row's part: never NULL, and
    plain enough for a folder name.  ``before_write`` is called before files are written and before
    the new snapshot counts; it may raise to stop the write."""
    spark, old = df.sparkSession, read_snapshot(df.sparkSession, path) or {"parts": {}, "turn": 0}
    before_write()
    if part is None:
        new = {WHOLE: "b" if old["parts"].get(WHOLE) == "a" else "a"}
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(os.path.join(path, _folder(new[WHOLE], WHOLE)))
    else:
        names = part_names(df, part)
        new = {p: "b" if old["parts"].get(p) == "a" else "a" for p in names}
        place = F.when(part.cast("string").isin([p for p in names if new[p] == "b"]), "b").otherwise("a")
        rows = df.withColumns({PLACE: place, PART: part.cast("string")})
        if names:  # rebalanced, so that a part has few files, and a large part several tasks
            (plain_ids(pack_ids(rows).hint("rebalance", F.col(PART)), rows).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
             .partitionBy(PLACE, PART).parquet(path))
        if touched is not None:
            new = {p: place for p, place in old["parts"].items() if p not in set(touched)} | new
    before_write()
    turn = old["turn"] + 1
    overwrite_text_file(spark, os.path.join(path, f"_snapshot.{turn % 2}"), json.dumps(
        {"turn": turn, "parts": new, "schema": json.loads(df.schema.json())}))


def unused_copies(spark: SparkSession, path: str, parts: Iterable[str] | None = None) -> dict[str, str]:
    """Folders of the places not in use that still hold files: earlier states of their parts."""
    snapshot = read_snapshot(spark, path) or {"parts": {}}
    found = {}
    for place in ("a", "b"):
        root = os.path.join(path, f"{PLACE}={place}")
        names = [n.removeprefix(f"{PART}=") for n in list_folders(spark, root) if n.startswith(f"{PART}=")]
        for part in names or ([WHOLE] if list_folders(spark, root, files=True) else []):
            if snapshot["parts"].get(part) != place and (parts is None or part in set(parts)):
                found[part] = os.path.join(path, _folder(place, part))
    return found
