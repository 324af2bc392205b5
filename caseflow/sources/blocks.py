"""A restartable store of scored blocks with an append-only run log.

Layout under the store's root:

* ``blocks/block_id=<b>/`` - the block's rows as delimited files with a header
* ``rows/block_id=<b>/`` - rows set aside by block, for runs that work block by block
* ``run_log/`` - Parquet, one row appended per block written (or any other folder given)

Writing a set of blocks is one Spark job with dynamic partition overwrite,
so only those blocks' folders are replaced and the others are untouched.
The run log is appended only after the data commit, which makes it the
progress journal: a block counts as finished when it has a log row and a
folder.  A block interrupted mid-write has no log row and is redone, and
the overwrite means it is never doubled.

Each stored row carries the clock reading at which it was ready, so every
block's own seconds are known although one job writes many blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from caseflow.schemas import RUN_LOG
from caseflow.sources import files
from caseflow.sources.delimited import READ_OPTIONS, WRITE_OPTIONS

# Nanoseconds on the clock of the task that made a row.
READY_NS = "ready_ns"


class BlockStore:
    """Per-block delimited output plus its run log, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, sep: str = ",", log_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sep = sep
        self.log_path = log_path or f"{self.root}/run_log"

    @property
    def blocks_path(self) -> str:
        return f"{self.root}/blocks"

    def block_path(self, block_id: int) -> str:
        return f"{self.blocks_path}/block_id={int(block_id)}"

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    def has_rows(self) -> bool:
        """Whether :meth:`set_aside` has stored its rows to the end."""
        return self._exists(f"{self.rows_path}/_SUCCESS")

    def set_aside_blocks(self) -> list[int]:
        """Ids of the blocks that :meth:`set_aside` has stored, found by listing."""
        return [block_id for block_id, _ in self._folders_in(self.rows_path)]

    # -- writing ---------------------------------------------------------------------

    def set_aside(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` by block, one file a block, and read them back; a restart finds them there.

        Filtering the result on ``block_id`` reads that block alone.
        """
        if not self.has_rows():
            rows.repartition("block_id").write.mode("overwrite").partitionBy("block_id").parquet(self.rows_path)
        return self.spark.read.schema(rows.schema).parquet(self.rows_path)

    def write(
        self,
        scored: DataFrame,
        block_ids: Iterable[int] | None = None,
        ranges: DataFrame | None = None,
        by_block: bool = False,
    ) -> DataFrame:
        """Write the named blocks (all blocks if None) and append one log row per block.

        ``scored`` carries a ``block_id`` column.  ``ranges`` may give each
        block's ``start_row`` and ``end_row``; without it they are logged as
        null.  ``by_block`` says that each task of ``scored`` makes whole blocks
        one after another, as after :meth:`set_aside`; other rows are brought
        together by block first.  A block's seconds run from its first row to its
        last.  Returns the appended log rows.
        """
        ids = None if block_ids is None else sorted({int(b) for b in block_ids})
        rows = scored if ids is None else scored.where(F.col("block_id").isin(ids))
        if not by_block:
            # One task per block: a block is one file, not a fragment from every task.
            rows = rows.repartition("block_id").sortWithinPartitions("block_id")
        clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")
        rows = rows.withColumn(READY_NS, clock)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**WRITE_OPTIONS)
            .option("sep", self.sep)
            .partitionBy("block_id")
            .csv(self.blocks_path)
        )
        return self._append_log([c for c in rows.columns if c != "block_id"], ids, ranges)

    def _append_log(self, columns: list[str], ids: list[int] | None, ranges: DataFrame | None) -> DataFrame:
        ready = StructType([StructField(READY_NS, LongType())])
        written = self._read_folders(ready, ids, columns)
        seconds = (F.max(READY_NS) - F.min(READY_NS)) / F.lit(1e9)
        counts = written.groupBy("block_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.greatest(seconds, F.lit(1e-6)).alias("elapsed_s")
        )
        if ranges is not None:
            counts = counts.join(ranges.select("block_id", "start_row", "end_row"), "block_id", "left")
        else:
            counts = counts.withColumn("start_row", F.lit(None)).withColumn("end_row", F.lit(None))
        log_rows = counts.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_LOG.fields],
            F.lit(self.sep.join(columns)).alias("header"),
        )
        log_rows = log_rows.checkpoint(eager=True)
        log_rows.write.mode("append").parquet(self.log_path)
        return log_rows.drop("header")

    # -- reading ---------------------------------------------------------------------

    def _exists(self, path: str) -> bool:
        return files.exists(self.spark, path)

    def block_folders(self) -> list[tuple[int, str]]:
        """``(block_id, folder)`` of every block on storage, found by listing."""
        return self._folders_in(self.blocks_path)

    def _folders_in(self, path: str) -> list[tuple[int, str]]:
        named = files.folders(self.spark, path)
        found = [(int(name.split("=", 1)[1]), folder) for name, folder in named.items() if name.startswith("block_id=")]
        return sorted(found)

    def _header_of(self, folder: str) -> tuple[str, ...] | None:
        """Column names from the header line of one data file of ``folder``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")) and status.getLen() > 0:
                stream = fs.open(status.getPath())
                try:
                    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                    line = reader.readLine() or ""
                finally:
                    stream.close()
                return tuple(c.strip('"') for c in line.lstrip("\ufeff").split(self.sep))
        return None

    def _logged_headers(self) -> dict[int, tuple[str, ...]]:
        """Column order of each block in the run log, but for blocks logged with several."""
        if not self._exists(self.log_path):
            return {}
        log = self.spark.read.schema("block_id int, header string").parquet(self.log_path)
        per_block = log.groupBy("block_id").agg(F.min("header").alias("header"), F.max("header").alias("other"))
        return {r.block_id: tuple(r.header.split(self.sep)) for r in per_block.where("header = other").collect()}

    def _read_folders(
        self, schema: StructType, ids: list[int] | None = None, columns: list[str] | None = None
    ) -> DataFrame:
        """Block folders (all if ``ids`` is None), columns matched by name and cast to ``schema``, plus ``block_id``.

        Folders are grouped by their column order, and each group is one scan, so
        the plan has one scan per distinct order rather than one per block.  The
        order is that of ``columns`` or the run log's; only blocks that neither
        knows, such as those of another tool, have a file opened for its header.
        """
        known = {} if columns else self._logged_headers()
        wanted = None if ids is None else set(ids)
        groups: dict[tuple[str, ...], list[str]] = {}
        for block_id, folder in self.block_folders():
            if wanted is not None and block_id not in wanted:
                continue
            header = tuple(columns) if columns else known.get(block_id) or self._header_of(folder)
            if header is not None:
                groups.setdefault(header, []).append(folder)
        if not groups:
            empty = StructType([*schema.fields, StructField("block_id", IntegerType())])
            return self.spark.createDataFrame([], empty)
        block = F.regexp_extract(F.col("_metadata.file_path"), r"block_id=(\d+)", 1).cast("int")
        parts = []
        for header, folders in groups.items():
            positional = StructType([StructField(c, StringType()) for c in header])
            raw = (
                self.spark.read.options(**READ_OPTIONS)
                .option("sep", self.sep)
                .option("enforceSchema", "false")
                .schema(positional)
                .csv(folders)
            )
            parts.append(
                raw.select(
                    *[
                        (F.col(f"`{f.name}`") if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields
                    ],
                    block.alias("block_id"),
                )
            )
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def read_blocks(self, schema) -> DataFrame:
        """All stored rows, columns matched by name and cast to ``schema``, with ``block_id``."""
        return self._read_folders(schema)

    def read_log(self) -> DataFrame:
        if not self._exists(self.log_path):
            return self.spark.createDataFrame([], RUN_LOG)
        return self.spark.read.schema(RUN_LOG).parquet(self.log_path)

    def finished_blocks(self) -> set[int]:
        """Blocks with both a folder and a run-log row."""
        on_disk = {b for b, _ in self.block_folders()}
        logged = {r["block_id"] for r in self.read_log().select("block_id").distinct().collect()}
        return on_disk & logged

    # -- restartable loops -----------------------------------------------------------

    def resume(
        self,
        scored: DataFrame,
        all_blocks: Iterable[int],
        ranges: DataFrame | None = None,
        max_blocks: int | None = None,
        by_block: bool = False,
        at_once: int = 1,
    ) -> list[int]:
        """Write unfinished blocks in block order, ``at_once`` in each Spark job; return the blocks written.

        ``max_blocks`` stops after that many blocks, as a scheduler's time
        limit would; calling again continues from the first unfinished block.
        A stop in the middle of a job loses no more than that job's blocks.
        Give the result of :meth:`set_aside`, so that a step reads its own blocks only.
        """
        waiting = sorted(set(all_blocks) - self.finished_blocks())[:max_blocks]
        for i in range(0, len(waiting), at_once):
            self.write(scored, waiting[i : i + at_once], ranges, by_block)
        return waiting
