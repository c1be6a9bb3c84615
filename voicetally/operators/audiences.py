"""Aggregate per-cell counters for many overlapping dashboard selections at once.

Each selection is assigned to a group (`panel`) and a bit index within it (`seat`). A cell's
`audience` is a bitmask of the panel's selections that include the cell. Each counter is therefore
shuffled once per panel and summed for all its selections, instead of being copied per selection.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, xxhash64

from voicetally.operators.joins import join_lookup
from voicetally.operators.ranking import with_rank
from voicetally.scratch import materialize

# Maximum selections per panel. Bounds the counter arrays regardless of the number of selections.
PANEL_SIZE = 256
# Composite key that uniquely identifies a cell across editions.
CELL_KEY = ["edition", "cell"]
# Maximum number of selected cells to push down as an IN filter for file skipping.
MAX_LISTED_CELLS = 2_000
# Approximate limit on rows times seats per task. A task holds one batch in memory at a time.
TASK_ROWS = 50_000_000


@dataclass(frozen=True)
class Audiences:
    """Bitmap index of the selections that include each cell.

    `cells` holds a bitmask per selected cell and panel, `members` maps each selection to its panel
    and bit index, and `seats` is the maximum number of selections in any panel.
    """

    cells: DataFrame
    members: DataFrame
    seats: int

    @classmethod
    def of(cls, matches: DataFrame) -> "Audiences":
        """Build the index from (edition, cell, request_id) matches between cells and selections."""
        matches = materialize(matches.select(*CELL_KEY, "request_id"))
        # Assign panels per edition so that each cell joins to as few panels as possible.
        requests = matches.groupBy("request_id").agg(F.min("edition").alias("edition"))
        members = materialize(
            with_rank(requests, ["request_id"], "number", ["edition"]).selectExpr(
                "request_id",
                f"shiftleft(bigint(edition), 32) + (number - 1) DIV {PANEL_SIZE} AS panel",
                f"int((number - 1) % {PANEL_SIZE}) AS seat",
            )
        )
        num_bits = (members.agg(F.max("seat")).first()[0] or 0) + 1
        masks = (
            expr(f"bit_or(if(seat DIV 64 = {n}, shiftleft(1L, seat % 64), 0L))")
            for n in range(math.ceil(num_bits / 64))
        )
        grouped = join_lookup(matches, members, ["request_id"]).groupBy(
            *CELL_KEY, "panel"
        )
        return cls(
            materialize(grouped.agg(array(*masks).alias("audience"))), members, num_bits
        )

    def add_up(self, counters: DataFrame, *keys: str) -> DataFrame:
        """Sum per-cell counters by `request_id` and `keys`."""
        return self.per_request(self.per_panel(counters, *keys))

    def per_panel(self, counters: DataFrame, *keys: str) -> DataFrame:
        """Sum counters by `panel` and `keys` into arrays indexed by `seat`.

        Each row includes its combined `audience` bitmask. The input is repartitioned by key first
        to avoid shuffling partially aggregated arrays.
        """
        sum_cols = counters.drop(*CELL_KEY, *keys).columns
        keys = ["panel", *keys]
        selected = join_lookup(self._pruned(counters), self.cells, CELL_KEY)
        sorted_df = (
            selected.repartition(self._tasks(selected), *keys)
            .withColumn("key_hash", xxhash64(*keys))
            .sortWithinPartitions("key_hash", *keys)
            .select(*keys, "audience", *sum_cols)
        )
        arrays = sorted_df.withColumns(
            {c: array(c).cast("array<bigint>") for c in sum_cols}
        )
        return sorted_df.mapInArrow(
            partial(_sum_runs, keys=keys, seats=self.seats), arrays.schema
        )

    def per_request(self, panel_sums: DataFrame) -> DataFrame:
        """Expand `per_panel` rows into one row of counters for each `request_id` in the bitmask."""
        select_exprs = (
            f"{name}[seat] AS {name}" if dtype.startswith("array") else name
            for name, dtype in panel_sums.drop("panel", "audience").dtypes
        )
        is_bit_set = "getbit(audience[shiftright(seat, 6)], seat & 63) = 1"
        matched = join_lookup(panel_sums, self.members, ["panel"]).filter(is_bit_set)
        return matched.selectExpr("request_id", *select_exprs)

    def _tasks(self, selected: DataFrame) -> int:
        """Compute the partition count from rows times seats; Spark would only use input size."""
        parallelism = selected.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, math.ceil(selected.count() * self.seats / TASK_ROWS))

    def _pruned(self, counters: DataFrame) -> DataFrame:
        selected_cells = self.cells.select("cell").limit(MAX_LISTED_CELLS + 1).collect()
        if len(selected_cells) > MAX_LISTED_CELLS:
            return counters
        cell_literals = ", ".join(f"{row.cell}L" for row in selected_cells)
        return counters.filter(f"cell IN ({cell_literals or 'NULL'})")


def _sum_runs(
    batches: Iterable[pa.RecordBatch], keys: list[str], seats: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each run of consecutive equal `keys` into one row. Runs may span batches."""
    pending_keys, pending = None, {}
    for batch in filter(len, batches):
        run_keys, sums = _sum_batch(batch, keys, seats)
        if pending and pending_keys.equals(run_keys[:1]):
            sums["audience"][:1] |= pending.pop("audience")
            for name, partial_sum in pending.items():
                sums[name][:1] += partial_sum
        elif pending:
            yield _append_list_columns(pending_keys, pending)
        yield _append_list_columns(
            run_keys[:-1], {name: rows[:-1] for name, rows in sums.items()}
        )
        pending_keys = run_keys[-1:]
        pending = {name: rows[-1:] for name, rows in sums.items()}
    if pending:
        yield _append_list_columns(pending_keys, pending)


def _sum_batch(
    batch: pa.RecordBatch, keys: list[str], seats: int
) -> tuple[pa.RecordBatch, dict[str, np.ndarray]]:
    """Return each run's `keys` and the aggregated bitmask and counter matrices, one row per run."""
    key_codes = [
        batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys
    ]
    run_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
    bitmasks = batch["audience"].flatten().to_numpy().reshape(len(batch), -1)
    bits = np.unpackbits(
        bitmasks.view(np.uint8), axis=1, count=seats, bitorder="little"
    )
    row_masks = np.ascontiguousarray(bits.T)
    sums = {"audience": np.bitwise_or.reduceat(bitmasks, run_starts)}
    for name in batch.schema.names[len(keys) + 1 :]:
        counts = batch[name].fill_null(0).to_numpy().astype(np.int64)
        sums[name] = np.array(
            [np.add.reduceat(counts * mask, run_starts) for mask in row_masks]
        ).T
    return batch.select(keys).take(run_starts), sums


def _append_list_columns(
    rows: pa.RecordBatch, matrices: dict[str, np.ndarray]
) -> pa.RecordBatch:
    list_arrays = [
        pa.ListArray.from_arrays(
            np.arange(0, m.size + 1, m.shape[1], dtype=np.int32), m.ravel()
        )
        for m in matrices.values()
    ]
    return pa.record_batch(
        [*rows.columns, *list_arrays], names=[*rows.schema.names, *matrices]
    )
