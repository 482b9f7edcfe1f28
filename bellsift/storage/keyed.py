"""Tables that let a micro-batch or load look up its keys without scanning the whole date partition.

Files are sorted by key and use small pages, so Parquet statistics and the page index narrow a lookup to the
one page that may contain the key. Late-arriving rows widen the key range of every batch's file, which defeats
min/max pruning, so Parquet Bloom filters are used to skip those files.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bellsift.functions import ColumnOrName
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import with_previous_row
from bellsift.runtime.workspace import materialize
from bellsift.storage.tables import AppendTable, date_partition_name

# Limit the key ranges pushed down to a scan, since every row group and page is checked against all of them.
# Larger tables get more scans. Past that limit the closest ranges are merged, which reads extra rows but misses none.
STRETCHES = 256
BYTES_PER_SCAN = 2 << 20
MOST_SCANS = 32
# Once a large load has one row per this many stored bytes, scanning the data is cheaper than sorting the load's keys.
DENSE_BYTES_PER_ROW = 128
PAGE_ROWS = 512
ROW_GROUP_ROWS = 1 << 16
_TESTS_IN_A_ROW = 8


class KeyedTable(AppendTable):
    """An append table clustered by one key column: by value for a bigint, by hash for any other type."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        fold: Callable = lambda rows: rows,
    ) -> None:
        is_bigint = StructType.fromDDL(schema)[key].dataType == LongType()
        self.key = key
        self._sort_key = key if is_bigint else f"{key}_hash"
        self._sort_value = col(key) if is_bigint else xxhash64(key)
        super().__init__(
            spark,
            path,
            schema if is_bigint else f"{schema}, {self._sort_key} bigint",
            fold,
        )
        self.file_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            # Parquet doesn't write Bloom filters for dictionary-encoded columns.
            f"parquet.enable.dictionary#{self._sort_key}": False,
            f"parquet.bloom.filter.enabled#{self._sort_key}": True,
            f"parquet.bloom.filter.fpp#{self._sort_key}": 1e-6,
            f"parquet.bloom.filter.candidates.number#{self._sort_key}": 10,
            "parquet.bloom.filter.adaptive.enabled": True,
        }

    def _arranged(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return rows.repartitionByRange(
            *partition_cols, self._sort_key
        ).sortWithinPartitions(*partition_cols, self._sort_key)

    def append_batch(self, rows: DataFrame, batch_id: int | str) -> None:
        super().append_batch(
            rows.withColumn(self._sort_key, self._sort_value), batch_id
        )

    def read_earlier(self, dates: Collection[date], batch_id: int) -> DataFrame:
        """Read the given dates, excluding rows written by an incomplete attempt at this batch."""
        schema_with_batch_id = StructType(
            [*self.schema, StructField("batch_id", StringType())]
        )
        stored = AppendTable(self.spark, self.path, schema_with_batch_id).read(dates)
        return stored.where(col("batch_id") != str(batch_id)).drop("batch_id")

    def probe(
        self, rows: DataFrame, dates: Collection[date], batch_id: int
    ) -> DataFrame:
        """Return rows from earlier batches that match `rows` on date and key. Null keys never match."""
        candidates = self._in_stretches(self.read_earlier(dates, batch_id), rows, dates)
        return self._matching(
            candidates, rows.where(col(self.key).isNotNull()), [self.key]
        )

    def _near(self, rows: DataFrame, column: ColumnOrName) -> DataFrame:
        if not isinstance(column, str) or column != self.key:
            return super()._near(rows, column)
        stored = self.read(dates := collect_distinct_dates(rows))
        return union_by_name(
            [
                self._in_stretches(stored, rows, dates),
                stored.where(isnull(self._sort_key)),
            ]
        )

    def _in_stretches(
        self, stored: DataFrame, rows: DataFrame, dates: Collection[date]
    ) -> DataFrame:
        """Filter the stored rows for the given dates to key ranges that cover the keys of `rows`.

        Dates where `rows` is dense are scanned as a single range, which reads only a few stored rows per input row.
        """
        partition_sizes = {
            day: size
            for day in dates
            if (size := self._folder.size(date_partition_name(day)))
        }
        key_stats = (
            rows.groupBy("run_date")
            .agg(F.count("*"), F.min(self._sort_value), F.max(self._sort_value))
            .dropna()
        )
        dense_bounds, sparse_sizes = {}, {}
        for day, count, low, high in (
            key_stats.where(col("run_date").isin(*partition_sizes)).collect()
            if partition_sizes
            else ()
        ):
            if count > max(
                STRETCHES * MOST_SCANS, partition_sizes[day] // DENSE_BYTES_PER_ROW
            ):
                dense_bounds[day] = (low, high)
            else:
                sparse_sizes[day] = partition_sizes[day]

        scans = [stored.limit(0)]
        if dense_bounds:
            lows, highs = zip(*dense_bounds.values())
            in_range = col(self._sort_key).between(min(lows), max(highs))
            scans.append(stored.where(col("run_date").isin(*dense_bounds) & in_range))
        if sparse_sizes:
            is_sparse_date = col("run_date").isin(*sparse_sizes)
            scans += self._scans(
                stored.where(is_sparse_date),
                rows.where(is_sparse_date),
                sum(sparse_sizes.values()),
            )
        return union_by_name(scans)

    def _scans(self, stored: DataFrame, rows: DataFrame, size: int) -> list[DataFrame]:
        """Build disjoint scans over `size` bytes of stored data, skipping the gaps between the keys of `rows`."""
        max_ranges = STRETCHES * min(1 + size // BYTES_PER_SCAN, MOST_SCANS)
        key_ranges = merge_nearby_ranges(
            compute_key_ranges(rows.select(self._sort_value), max_ranges), STRETCHES
        )
        # Bloom filters only support point lookups. A range in the same predicate would stop them from skipping files.
        single_key_ranges = [(low, high) for low, high in key_ranges if low == high]
        multi_key_ranges = [(low, high) for low, high in key_ranges if low < high]
        return [
            stored.where(
                _build_range_predicate(
                    f"`{self._sort_key}`", ranges[start : start + STRETCHES]
                )
            )
            for ranges in (single_key_ranges, multi_key_ranges)
            for start in range(0, len(ranges), STRETCHES)
        ]

    def admit(
        self, rows: DataFrame, dates: Collection[date], batch_id: int
    ) -> DataFrame:
        """Deduplicate `rows` against earlier batches by date and key, then store and return the new rows.

        Rows with a null key are always returned but never stored. Replaying a batch gives the same result.
        """
        new_rows = materialize(
            rows.join(
                self.probe(rows, dates, batch_id), ["run_date", self.key], "left_anti"
            )
        )
        self.append_batch(new_rows.where(col(self.key).isNotNull()), batch_id)
        return new_rows


def compute_key_ranges(keys: DataFrame, max_ranges: int) -> list[tuple[int, int]]:
    """Return the tightest cover of integer keys by up to `max_ranges` sorted ranges, splitting at the widest gaps."""
    with_previous = with_previous_row(
        keys.toDF("key").dropna().distinct(), [], "key", ["key"]
    )
    gaps = with_previous.select(col("previous.key").alias("below"), "key").where(
        "key > below + 1"
    )
    widest_gaps = gaps.orderBy(col("below").cast("double") - col("key"), "key").limit(
        max_ranges - 1
    )
    outer_bounds = keys.toDF("key").agg(F.max("key"), F.min("key")).dropna()
    bounds = outer_bounds.union(widest_gaps).collect()
    return list(
        zip(sorted(low for _, low in bounds), sorted(high for high, _ in bounds))
    )


def merge_nearby_ranges(
    ranges: Sequence[tuple[int, int]], min_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges across their narrowest gaps, as long as the total covered width at most doubles.

    Skipping such gaps saves too little to justify extra scans. Merging stops once `min_ranges` ranges remain.
    """
    if len(ranges) <= min_ranges:
        return list(ranges)
    gaps = sorted(
        (next_low - prev_high - 1, prev_high, next_low)
        for (_, prev_high), (next_low, _) in pairwise(ranges)
    )
    covered_width = sum(high - low + 1 for low, high in ranges)
    merge_count = sum(
        added_width <= covered_width
        for added_width in accumulate(
            width for width, *_ in gaps[: len(ranges) - min_ranges]
        )
    )
    bounds = sorted(
        [
            ranges[0][0],
            ranges[-1][1],
            *(bound for _, *gap in gaps[merge_count:] for bound in gap),
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _build_range_predicate(name: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that checks whether a column falls in any of the sorted ranges.

    The predicate is nested as a binary search, so each row needs only a few comparisons.
    """
    if len(ranges) <= _TESTS_IN_A_ROW:
        return " OR ".join(
            (
                f"{name} = {low}L"
                if low == high
                else f"{name} >= {low}L AND {name} <= {high}L"
            )
            for low, high in ranges
        )
    mid = len(ranges) // 2
    lower = _build_range_predicate(name, ranges[:mid])
    upper = _build_range_predicate(name, ranges[mid:])
    pivot = ranges[mid][0]
    return f"{name} < {pivot}L AND ({lower}) OR {name} >= {pivot}L AND ({upper})"
