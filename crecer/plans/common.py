"""Shared pieces of the jobs: one run's folder and its persisted steps.

A run writes each step other steps reuse (file status, cleaned visits,
rejects) once to its folder under the shared checkpoint folder and reads it
back.  That cuts the lineage, so a lost executor recomputes from the written
table instead of from the raw rows, and every later step reads the typed
table instead of re-running the cleaner.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer import config
from crecer.operators import cleaning, quality, snowflake
from crecer.operators.ordering import broadcast_if_small
from crecer.session import new_run_dir
from crecer.sources.store import SnapshotStore
from crecer.sources.tables import Tables


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new path and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Run:
    """One run of a job over a folder of input tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        raw: DataFrame | None = None,
        files: DataFrame | None = None,
        landing_pattern: str = config.LANDING_FOLDER_PATTERN,
        store: str | None = None,
    ):
        """``raw`` and ``files`` replace the folder's landed rows and workbook
        catalogue, for runs that read the workbooks themselves;
        ``landing_pattern`` matches the folders whose workbooks are loaded.
        ``store`` is the folder of a snapshot store that outlives the run: loads
        continue from its newest snapshot and publish there, reports read it."""
        self.spark = spark
        self.landing_pattern = landing_pattern
        self.inputs = Tables(spark, data_dir)
        self.dir = new_run_dir(spark, job)
        self.lasting = store is not None
        self._written: Counter[str] = Counter()
        self._taken: set[int] = set()
        self.store = SnapshotStore(spark, store or self.path("store"))
        if raw is not None:
            self.raw = raw
        if files is not None:
            self.files = files

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def persist(self, df: DataFrame, name: str) -> DataFrame:
        self._written[name] += 1
        again = self._written[name]
        return write_table(df, self.path(name if again == 1 else f"{name}-{again}"))

    def take_files(self, seqs: Iterable[int]) -> None:
        """Clean only these files, besides those that an earlier call took.

        Visits that are cleaned already are kept if they hold all these files.
        """
        if "cleaned" in vars(self) and (not self._taken or self._taken.issuperset(seqs)):
            return
        if not self._taken:
            self._landed = self.raw
        self._taken.update(seqs)
        self.raw = self._landed.where(F.col(config.FILE_SEQ).isin(sorted(self._taken)))
        for step in ("cleaned", "cleaned_by_file", "unfilled", "rejects", "batch"):
            vars(self).pop(step, None)

    def skip_committed(self) -> None:
        """Leave out the files that the store has committed, before anything is checked or cleaned."""
        done = broadcast_if_small(self.persist(self.store.committed_file_seqs().distinct(), "committed_before"))
        self.raw = self.raw.join(done, config.FILE_SEQ, "left_anti")
        self.files = self.files.join(done, F.col("file_seq") == done[config.FILE_SEQ], "left_anti")

    @cached_property
    def raw(self) -> DataFrame:
        return self.inputs.raw_visits()

    @cached_property
    def files(self) -> DataFrame:
        return self.inputs.workbook_files()

    @property
    def stored(self) -> Tables:
        """The stored tables as last published, or the folder's before the first load."""
        return (self.store.tables() if self.lasting else None) or self.inputs

    @cached_property
    def status(self) -> DataFrame:
        """Per-file status table, persisted."""
        status = quality.ingest_status(self.files, self.raw, self.landing_pattern)
        return self.persist(status, "ingest_status")

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned visits of the ok files, persisted for the load."""
        return self.persist(
            cleaning.clean_visits(self.raw, self.status, stage=self.persist), "clean_visits"
        )

    @cached_property
    def cleaned_by_file(self) -> DataFrame:
        """Cleaned visits, persisted in file order, so that reading one file skips the rest."""
        return self.persist(self.cleaned.repartitionByRange(config.FILE_SEQ, config.ROW_SEQ), "clean_visits_by_file")

    @cached_property
    def unfilled(self) -> DataFrame:
        """Cleaned visits whose missing measurements are left null; not persisted,
        so a job reads only the columns it needs."""
        return cleaning.clean_before_imputation(cleaning.only_ok_files(self.raw, self.status))

    @cached_property
    def rejects(self) -> DataFrame:
        """Cleaned visits the store cannot key, persisted with their reasons."""
        return self.persist(snowflake.reject_rows(self.cleaned), "rejects")

    @cached_property
    def batch(self) -> DataFrame:
        """Cleaned visits minus the rejects."""
        return snowflake.keyable(self.cleaned)

    def ok_files(self) -> DataFrame:
        return self.status.where(F.col("status") == "ok")
