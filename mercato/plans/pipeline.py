"""The daily full refresh and partial rebuilds, as one Spark application.

``full_refresh`` runs, in order: manifest → bronze → quality gate → silver → gold →
model tests → exports, and returns the KPI row.  Every write replaces a whole table,
so a run is idempotent: running it again with the same input and run time rewrites
the same tables.

Restarts.  After each step a small progress marker records the run's identity (a
hash of the chosen raw files' names, sizes and modification times, and the run time).  A restarted run with the same
identity skips finished steps and redoes the interrupted one; any other run starts
from the beginning.  An interrupted write leaves the table as it was.

Concurrency.  A lock file, created atomically, keeps a second run off the same lake
folder.  Its owner rewrites it every few seconds.  A lock that stands still for longer
belongs to a run that died, and the next run takes it over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from mercato.operators import quality as Q
from mercato.plans.gates import bronze_quality_report, model_tests
from mercato.plans.kpis import kpi_summary
from mercato.plans.marts import MART_NAMES, build_marts
from mercato.plans.silver import orders_enriched_to_store
from mercato.sources.entities import ENTITIES
from mercato.sources.exports import kpi_json_sink, mart_csv_export
from mercato.sources.raw_files import (list_files, load_bronze_table, raw_manifest,
                                       require_complete, write_manifest)
from mercato.sources.files import (create_exclusive, delete_path, overwrite_text_file, read_text_file)
from mercato.sources.storage import layer_scan, register_table, table_overwrite

KPI_SCHEMA = ("generated_at string, total_revenue double, total_orders bigint, "
              "avg_delivery_days double")
STEPS = ("manifest", "bronze", "gate", "silver", "gold", "tests", "exports")
BEAT_SECONDS = 4


class ConcurrentRunError(RuntimeError):
    """Another run holds the lake folder."""


class LostLockError(RuntimeError):
    """This run stood still for so long that another took its lake folder over."""


class RunLock:
    """Exclusive hold on a lake folder: a lock file created atomically, which a background
    thread rewrites every ``beat_seconds`` while the run is alive.  If it doesn't change for
    more than two beats, its run is gone.  Clocks of different machines aren't compared.

    A run may also have been paused and wake up later.  It calls ``check`` before every write, which
    raises if the lock has another owner by now."""

    def __init__(self, spark: SparkSession, lake_dir: str, beat_seconds: float = BEAT_SECONDS):
        self.spark, self.path = spark, os.path.join(lake_dir, "_run.lock")
        self.beat = beat_seconds
        self.owner = uuid.uuid4().hex
        self._stop = threading.Event()
        self._thread = None
        self._lost = False
        self._file = threading.Lock()  # keeps this run from reading its own half-written heartbeat

    def _body(self) -> str:
        return json.dumps({"owner": self.owner, "heartbeat": time.time()})

    def _read(self) -> str | None:
        try:
            return read_text_file(self.spark, self.path)
        except Py4JJavaError:  # read while its owner was writing it
            return f"changing {time.monotonic()}"

    def _take_over(self) -> None:
        """Replace a lock that stands still.  Of several runs that see the same one, only that
        which creates the claim file may do so."""
        seen, start = self._read(), time.monotonic()
        while time.monotonic() < start + 2.5 * self.beat:
            time.sleep(self.beat / 4)
            if self._read() != seen:
                raise ConcurrentRunError(f"lake folder is in use ({self.path})")
        claim = f"{self.path}.{hashlib.sha256((seen or '').encode()).hexdigest()[:16]}"
        if not create_exclusive(self.spark, claim, self.owner):
            raise ConcurrentRunError(f"another run takes the lake folder over ({claim})")
        try:
            if self._read() != seen:
                raise ConcurrentRunError(f"lake folder is in use ({self.path})")
            overwrite_text_file(self.spark, self.path, self._body())
        finally:
            delete_path(self.spark, claim)

    def __enter__(self):
        if not create_exclusive(self.spark, self.path, self._body()):
            self._take_over()
        self._thread = threading.Thread(target=self._renew, daemon=True)
        self._thread.start()
        return self

    def _renew(self) -> None:
        while not self._stop.wait(self.beat):
            try:
                if not self._is_mine():
                    self._lost = True
                    return
                with self._file:
                    overwrite_text_file(self.spark, self.path, self._body())
            except Py4JJavaError:  # one beat may fail; the next comes before the lock looks dead
                continue

    def _is_mine(self) -> bool:
        for _ in range(20):
            try:
                with self._file:
                    return json.loads(read_text_file(self.spark, self.path) or "")["owner"] == self.owner
            except (ValueError, Py4JJavaError):  # gone, or another run is writing it
                time.sleep(self.beat / 40)
        return False

    def check(self) -> None:
        """Raise :class:`LostLockError` if the lake folder has another owner by now."""
        if self._lost or not self._is_mine():
            self._lost = True
            raise LostLockError(f"the lake folder was taken over by another run ({self.path})")

    def __exit__(self, *exc):
        self._stop.set()
        if self._thread is not None:
            self._thread.join()
        if self._is_mine():
            delete_path(self.spark, self.path)
        return False


class Progress:
    """Per-step completion markers tagged with the run identity."""

    def __init__(self, spark: SparkSession, lake_dir: str, run_key: str):
        self.spark, self.dir, self.key = spark, os.path.join(lake_dir, "_progress"), run_key

    def done(self, step: str) -> bool:
        return read_text_file(self.spark, os.path.join(self.dir, step)) == self.key

    def clear(self, steps: Iterable[str]) -> None:
        """Forget steps whose tables are about to be replaced, or were built from such."""
        for step in steps:
            overwrite_text_file(self.spark, os.path.join(self.dir, step), "")

    def mark(self, step: str) -> None:
        overwrite_text_file(self.spark, os.path.join(self.dir, step), self.key)


def run_concurrently(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions from driver threads so their jobs share the
    cluster; results come back in task order and the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _run_key(manifest_rows, at: dt.datetime) -> str:
    text = json.dumps(sorted([list(map(str, r)) for r in manifest_rows]) + [at.isoformat()])
    return hashlib.sha256(text.encode()).hexdigest()


def build_gold(spark: SparkSession, lake_dir: str, before_write: Callable[[], None]) -> None:
    """Build the five marts anew from stored silver."""
    silver = layer_scan(spark, lake_dir, "silver", "orders_enriched")
    run_concurrently([lambda n=name, d=df: table_overwrite(d, lake_dir, "gold", n, before_write=before_write)
                      for name, df in build_marts(silver, ordered=False).items()])


def _stored_models(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    out = {"orders_enriched": layer_scan(spark, lake_dir, "silver", "orders_enriched")}
    out.update({m: layer_scan(spark, lake_dir, "gold", m) for m in MART_NAMES})
    return out


def _stored_kpis(spark: SparkSession, lake_dir: str, at: dt.datetime) -> DataFrame:
    models = _stored_models(spark, lake_dir)
    return kpi_summary(models["orders_enriched"], models["revenue_daily"],
                       models["delivery_performance"], at)


def write_exports(spark: SparkSession, lake_dir: str, at: dt.datetime) -> None:
    """Export the stored marts and the KPIs of the run at ``at``."""
    export_dir = os.path.join(lake_dir, "exports")
    mart_csv_export(spark, {m: layer_scan(spark, lake_dir, "gold", m) for m in MART_NAMES}, export_dir)
    kpi_json_sink(_stored_kpis(spark, lake_dir, at), os.path.join(export_dir, "kpi_summary"))


def full_refresh(spark: SparkSession, raw_dir: str, lake_dir: str, at: dt.datetime,
                 until: str | None = None) -> DataFrame | None:
    """Run the daily refresh of ``lake_dir`` from the CSV files in ``raw_dir`` at run
    time ``at``; returns the KPI row.  ``until`` stops after the named step (the
    steps are the ones in ``STEPS``) and returns None.

    A failed quality gate raises before silver is touched, so silver, gold and the
    exports keep their previous content; a failed model test raises after gold is
    written and before the exports."""
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}; expected one of {STEPS}")
    with RunLock(spark, lake_dir) as lock:
        listing = list_files(spark, raw_dir)
        manifest = raw_manifest(listing, at).where("folder = ''")
        require_complete(manifest)
        chosen = {r.entity: r.source_file for r in manifest.collect()}
        # The run's identity: the chosen files (name, size, modification time) and T.
        files = [(r.file_name, r.size_bytes, str(r.modified_at)) for r in listing.where(
            listing.file_name.isin(list(chosen.values())) & (listing.folder == "")).collect()]
        progress = Progress(spark, lake_dir, _run_key(sorted(files), at))

        def step(name, work):
            if not progress.done(name):
                lock.check()
                progress.clear(STEPS[STEPS.index(name):])
                work()
                lock.check()
                progress.mark(name)
            return name == until

        if step("manifest", lambda: write_manifest(manifest, os.path.join(lake_dir, "manifest"),
                                                   per_folder=False)):
            return None

        def load_bronze():
            run_concurrently([lambda e=entity: load_bronze_table(
                spark, os.path.join(raw_dir, chosen[e]), lake_dir, e, at, lock.check) for entity in ENTITIES])
        if step("bronze", load_bronze):
            return None

        def gate():
            bronze = {e: layer_scan(spark, lake_dir, "bronze", e) for e in ENTITIES}
            Q.enforce(bronze_quality_report(spark, bronze))
        if step("gate", gate):
            return None

        def silver():
            bronze = {e: layer_scan(spark, lake_dir, "bronze", e) for e in ENTITIES}
            table_overwrite(orders_enriched_to_store(bronze), lake_dir, "silver", "orders_enriched",
                            before_write=lock.check)
        if step("silver", silver):
            return None
        if step("gold", lambda: build_gold(spark, lake_dir, lock.check)):
            return None
        if step("tests", lambda: Q.enforce(model_tests(spark, _stored_models(spark, lake_dir)))):
            return None

        if step("exports", lambda: write_exports(spark, lake_dir, at)):
            return None
        register_layers(spark, lake_dir)
    return spark.read.schema(KPI_SCHEMA).json(os.path.join(lake_dir, "exports", "kpi_summary"))


def register_layers(spark: SparkSession, lake_dir: str) -> None:
    """Expose bronze, silver and gold of ``lake_dir`` in the session catalog."""
    for entity in ENTITIES:
        register_table(spark, lake_dir, "bronze", entity)
    register_table(spark, lake_dir, "silver", "orders_enriched")
    for mart in MART_NAMES:
        register_table(spark, lake_dir, "gold", mart)


def rebuild_layers(spark: SparkSession, lake_dir: str,
                   layers: tuple[str, ...] = ("silver", "gold")) -> DataFrame:
    """Rebuild silver, gold or both from the stored bronze tables (gold always reads
    the stored silver), leave other layers untouched, and return the model-test
    report over the stored silver and gold."""
    unknown = set(layers) - {"silver", "gold"}
    if unknown:
        raise ValueError(f"unknown layer(s) {sorted(unknown)}")
    with RunLock(spark, lake_dir) as lock:
        if "silver" in layers:
            bronze = {e: layer_scan(spark, lake_dir, "bronze", e) for e in ENTITIES}
            table_overwrite(orders_enriched_to_store(bronze), lake_dir, "silver", "orders_enriched",
                            before_write=lock.check)
        if "gold" in layers:
            build_gold(spark, lake_dir, lock.check)
        return Q.counted(model_tests(spark, _stored_models(spark, lake_dir)))


def kpi_summary_export(spark: SparkSession, silver: DataFrame, out_dir: str,
                       at: dt.datetime) -> DataFrame:
    """Compute the KPI row from silver and its marts, write it as one JSON object under
    ``out_dir`` and return what was written."""
    from mercato.plans.marts import daily_revenue, delivery_performance

    kpis = kpi_summary(silver, daily_revenue(silver), delivery_performance(silver), at)
    path = os.path.join(out_dir, "kpi_summary")
    kpi_json_sink(kpis, path)
    return spark.read.schema(KPI_SCHEMA).json(path)


def mart_exports(spark: SparkSession, silver: DataFrame, out_dir: str) -> DataFrame:
    """Export the five marts built from ``silver`` as CSV under ``out_dir``."""
    return mart_csv_export(spark, build_marts(silver), os.path.join(out_dir, "exports"))



def run_time_now() -> dt.datetime:
    """The current UTC time to the second, as a zone-less run time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def kpi_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs of the tables in ``folder``, written as JSON under a fresh lake folder."""
    from mercato.plans.silver import silver_from_folder
    from mercato.session import scratch_path

    return kpi_summary_export(spark, silver_from_folder(spark, folder),
                              scratch_path(spark, "lake"), run_time_now())


def mart_csv_export_at(spark: SparkSession, folder: str) -> DataFrame:
    """CSV exports of the five marts of the tables in ``folder`` (fresh lake folder)."""
    from mercato.plans.silver import silver_from_folder
    from mercato.session import scratch_path

    return mart_exports(spark, silver_from_folder(spark, folder), scratch_path(spark, "lake"))
