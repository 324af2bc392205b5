"""Scoring runs: assign blocks, score, store per block, consolidate, load and finalize.

A run writes every block in one Spark job (blocks are output partitions,
not separate processes), appends one run-log row per block, consolidates
the blocks into one pipe-delimited export found by listing storage, loads
it by column name into a typed results table and stores the final types.
Reruns of single blocks and block-by-block resumption use the same store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from caseflow.config import BLOCK_SIZE, SPLIT_SEED, TARGET_CATEGORY, output_root
from caseflow.model.classifier import TextClassifier
from caseflow.operators.copies import number_copies
from caseflow.operators.positions import with_positions
from caseflow.plans import backfill, training_data
from caseflow.schemas import ENCODED_CORPUS, RECLASS_RESULTS, SCORED_EXPORT
from caseflow.sources.blocks import BlockStore
from caseflow.sources.delimited import read_delimited, write_delimited
from caseflow.sources.snapshots import load_typed_table, materialize

# Scored block rows as stored: the export columns, the final type and the block.
STORED_BLOCK = StructType(
    [*SCORED_EXPORT.fields, StructField("final_type", StringType())]
)

BACKFILL_COLS = [*backfill.SCORED_COLS, "block_id", "final_type"]
PREVIEW_ROWS = 10


# Spark jobs that a long run is cut into; each also lists, logs and commits its blocks.
SCORING_JOBS = 10


def blocks_at_once(n_blocks: int, cores: int) -> int:
    """Blocks that one Spark job scores: two for every core, or more where there would be over SCORING_JOBS jobs."""
    return max(2 * cores, -(-n_blocks // SCORING_JOBS))


def assign_blocks(rows: DataFrame, size: int = BLOCK_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows in seeded random order, cut into blocks of ``size`` by ``block_id``, from 0."""
    order = training_data.seeded_order(["servreqid", "text", "id", "label", "_copy"], seed)
    placed = with_positions(number_copies(rows), [order], position_col="_position").drop("_copy")
    return placed.withColumn("block_id", (F.col("_position") / F.lit(size)).cast("int")).drop("_position")


def score_rows(model: TextClassifier, rows: DataFrame, target: str = TARGET_CATEGORY) -> DataFrame:
    """Predicted code and name for every row, and the final type after the selective override."""
    scored = model.score(rows)
    return scored.select(
        *[c for c in rows.columns],
        F.col("predicted_label").alias("newlabel"),
        F.col("predicted_id").alias("newid"),
    ).withColumn("final_type", backfill.override_category(target))


def run_log_path(spark: SparkSession) -> str:
    """Parquet folder with the log rows of all runs, partitioned by ``run``."""
    return f"{output_root(spark)}/run_log"


@dataclass
class ScoringRun:
    """Where one scoring run keeps its blocks, export and tables."""

    spark: SparkSession
    root: str
    results_table: str = "reclass_results"
    final_table: str = "reclass_final_types"

    def __post_init__(self) -> None:
        # Each consolidation writes new folders; earlier exports stay as they are.
        self._token = uuid.uuid4().hex[:12]

    @property
    def store(self) -> BlockStore:
        # Every run has its own part of one lasting log.
        run = re.sub(r"[^A-Za-z0-9.-]+", "_", self.root)
        return BlockStore(self.spark, self.root, log_path=f"{run_log_path(self.spark)}/run={run}")

    @property
    def export_path(self) -> str:
        return f"{self.root}/consolidated/{self._token}"

    @property
    def preview_path(self) -> str:
        return f"{self.root}/consolidated_preview/{self._token}"

    def write_blocks(
        self, scored: DataFrame, block_ids=None, ranges: DataFrame | None = None, by_block: bool = False
    ) -> DataFrame:
        """Store the given blocks (all when None); returns their run-log rows."""
        return self.store.write(scored.select(*BACKFILL_COLS), block_ids, ranges, by_block)

    def stored_rows(self) -> DataFrame:
        """Every stored block row, read back by column name."""
        return self.store.read_blocks(STORED_BLOCK).select(*BACKFILL_COLS)

    def first_blocks(self, rows: DataFrame, n: int) -> DataFrame:
        """Those of the :meth:`stored_rows` in the first blocks that hold ``n`` rows; later blocks' files stay closed."""
        ids = [block_id for block_id, _ in self.store.block_folders()]
        taken = 1
        while taken < len(ids):
            first = rows.where(F.col("block_id") <= ids[taken - 1])
            # A block written by another tool may have a header and no rows.
            if first.limit(n).count() == n:
                return first
            taken *= 2
        return rows

    def consolidate(self) -> DataFrame:
        """One pipe-delimited export (header, no index) of every block found on storage, plus a preview."""
        rows = self.stored_rows()
        write_delimited(rows.select(*backfill.SCORED_COLS), self.export_path, sep="|")
        preview = backfill.consolidated_preview(self.first_blocks(rows, PREVIEW_ROWS), PREVIEW_ROWS)
        write_delimited(preview, self.preview_path, sep="|", single_file=True)
        return read_delimited(self.spark, self.export_path, SCORED_EXPORT, sep="|")

    def load_results(self) -> DataFrame:
        """Load the consolidated export by name into the typed results table (replacing its rows)."""
        export = read_delimited(self.spark, self.export_path, SCORED_EXPORT, sep="|")
        return load_typed_table(export, self.results_table, RECLASS_RESULTS)

    def finalize(self, target: str = TARGET_CATEGORY) -> DataFrame:
        """Store the final types of the loaded results as a named table."""
        final = backfill.final_request_types(self.spark.table(self.results_table), target)
        return materialize(final, self.final_table)

    def run(self, scored: DataFrame) -> DataFrame:
        """Every step over already scored rows: blocks, run log, export, preview, results table, final types."""
        self.write_blocks(scored)
        self.publish()
        return self.stored_rows()

    def publish(self) -> None:
        """Store export, preview, results table and final types of the stored blocks."""
        self.consolidate()
        self.load_results()
        self.finalize()

    def score(
        self,
        model: TextClassifier,
        rows: Callable[[], DataFrame],
        block_ids: Iterable[int] | None = None,
        max_blocks: int | None = None,
        size: int = BLOCK_SIZE,
    ) -> list[int]:
        """Score the blocks of ``block_ids`` (all when None) that have no complete output; returns them.

        ``rows()`` gives the encoded rows to score.  They are numbered, cut into
        blocks of ``size`` and set aside by the first call; later calls, also after
        a stop, find every row in its old block.  A stop loses the Spark job that is
        running, which :func:`blocks_at_once` keeps a small part of the whole.
        """
        spark, store = self.spark, self.store
        if not store.has_rows():
            store.set_aside(assign_blocks(rows(), size))
        schema = StructType([*ENCODED_CORPUS.fields, StructField("block_id", IntegerType())])
        aside = spark.read.schema(schema).parquet(store.rows_path)
        # All blocks but the last are full.
        last = max(store.set_aside_blocks(), default=0)
        n = last * size + aside.where(F.col("block_id") == last).count()
        blocks = range(-(-n // size))
        start = F.col("id") * size
        ranges = spark.range(len(blocks)).select(
            F.col("id").cast("int").alias("block_id"), start.alias("start_row"), F.least(start + size, F.lit(n)).alias("end_row")
        )
        wanted = blocks if block_ids is None else set(block_ids).intersection(blocks)
        scored = score_rows(model, aside).select(*BACKFILL_COLS)
        at_once = blocks_at_once(len(blocks), spark.sparkContext.defaultParallelism)
        return store.resume(scored, wanted, ranges, max_blocks, by_block=True, at_once=at_once)


def block_ids_of(scored: DataFrame) -> list[int]:
    """Block ids present in ``scored`` (one small aggregate; a manifest, not data)."""
    return [r[0] for r in scored.select(F.col("block_id").cast(IntegerType())).distinct().collect()]
