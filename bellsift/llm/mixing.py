"""Mix sources to target weights using weighted fair queueing.

Each source's documents are queued in shuffled order, once per allowed epoch. A document's virtual finish
time is its source's cumulative word count, including the document, divided by the source's target. Sorting
by that time yields a stream in which every prefix has the target mix, and the stream is truncated at the
budget. Both running totals use range partitioning, so a huge source does not skew the work onto one task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from bellsift.functions import ColumnOrName
from bellsift.llm.corpus import WORD_PATTERN
from bellsift.operators.frames import unique_column_name
from bellsift.operators.joins import lookup_join
from bellsift.operators.ranking import keep_first
from bellsift.runtime.workspace import materialize

_DOCUMENT_KEY = ("doc_id", "source", "text_hash")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    `targets` has each `source` with its `source_size` and `target` in words. `stream` has one row for each
    time a document is sampled, with its 1-based `position` and `epoch` and its virtual `finish` time.
    """

    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with `source`, `size`, `source_size`, `target` and its sampled word count, `taken`."""
        join_key = struct(*_DOCUMENT_KEY).alias("document")
        sampled_words_df = self.stream.groupBy(join_key).agg(
            F.sum("size").alias("taken")
        )
        usage_df = (
            self.sizes.select("*", join_key)
            .join(sampled_words_df, "document", "left")
            .fillna(0, ["taken"])
        )
        return lookup_join(usage_df, self.targets, ["source"]).select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: one row per sample, with all document columns plus `position` and `epoch`.

        Existing columns with those two names are overwritten. Sort by `position` to read the stream in order.
        """
        join_key = unique_column_name(docs, "document")
        samples_df = self.stream.select(
            struct(*_DOCUMENT_KEY).alias(join_key), "position", "epoch"
        )
        # The join can reuse the deduplication shuffle only if the join key types match exactly.
        key_expr = struct(*_document_key_columns()).cast(
            samples_df.schema[join_key].dataType
        )
        keyed_df = docs.drop("position", "epoch").withColumn(join_key, key_expr)
        return (
            keep_first(keyed_df, [join_key], [join_key])
            .join(samples_df, join_key)
            .drop(join_key)
        )


def _document_key_columns() -> list:
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    return [col("doc_id"), col("source").cast("string").alias("source"), text_hash]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document with its `source` and word count (`size`), materialized for `plan_mix`.

    A null text has size 0. Null sources and ids are treated as ordinary values. Rows are deduplicated on
    id, source and text. Other columns are ignored.
    Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    return materialize(
        docs.select(*_document_key_columns(), word_count.alias("size")).distinct()
    )


def assign_cyclic_weights(
    sizes: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, with sources in code point order, nulls last."""
    sources_df = _with_running_total(
        sizes.groupBy("source").agg(F.sum("size").alias("size")),
        [asc_nulls_last("source")],
    )
    cycle_idx = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return sources_df.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[cycle_idx].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix from the output of `compute_document_sizes`. The word `budget` defaults to the corpus size.

    The budget is allocated to sources in proportion to `weight`. Each source is capped at `epochs` times its
    size, and any shortfall is redistributed to the others. Sources without a positive weight and documents
    without words are excluded. The stream ends with the last document that fits the budget. Ties are
    broken by the shuffled order, so the stream is deterministic for a given input and seed.
    Long documents are never split, and empty input produces an empty stream.
    """
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    source_sizes_df = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        lookup_join(
            source_sizes_df, weights.groupBy("source").agg(weight), ["source"], "left"
        ).fillna(0)
    )
    if budget is None:
        budget = sources_df.agg(F.sum("source_size")).first()[0] or 0
    targets_df = _allocate_budget(sources_df, budget, epochs)

    candidates_df = sizes.where("size > 0").withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    )
    shuffled_df = candidates_df.withColumn(
        "lot", xxhash64("doc_id", "text_hash", "epoch", lit(seed))
    )
    queues_df = _with_running_total(
        shuffled_df, ["source", "epoch", "lot", "doc_id", "text_hash"]
    )
    source_offsets_df = queues_df.groupBy("source").agg(
        F.min(col("total") - col("size")).alias("before_source")
    )
    active_sources_df = materialize(
        lookup_join(source_offsets_df, targets_df.where("target > 0"), ["source"])
    )
    finish_time = (col("total") - col("before_source")) / col("target")
    scheduled_df = lookup_join(queues_df, active_sources_df, ["source"]).select(
        *shuffled_df.columns, finish_time.alias("finish")
    )
    stream_df = _with_running_total(
        scheduled_df, ["finish", "lot", *_DOCUMENT_KEY, "epoch"]
    ).where(col("total") <= budget)
    return MixPlan(sizes, targets_df, stream_df.drop("lot", "total"))


def _allocate_budget(sources: DataFrame, budget: int, epochs: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until uncapped sources cover the remaining budget."""
    max_words = col("source_size") * float(epochs)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * rate)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.select(
                "source", "source_size", least(max_words, weight * rate).alias("target")
            )
        rate = next_rate


def _with_running_total(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add each row's 1-based `position` in a total ordering and the inclusive running `total` of `size`."""
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range", spark_partition_id())
    )
    schema = (
        StructType(list(partitioned_df.schema))
        .add("position", LongType())
        .add("total", LongType())
    )
    # Range partition bounds are sampled, so materialize to ensure both reads below see the same partitioning.
    local_totals_df = materialize(
        partitioned_df.mapInArrow(_accumulate_partition, schema)
    )
    window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total_cols = ("position", "total")
    offsets_df = local_totals_df.groupBy("range").agg(
        *(
            F.sum(F.max(name)).over(window).alias(f"{name}_before")
            for name in total_cols
        )
    )
    global_totals = (
        (col(name) + zeroifnull(f"{name}_before")).alias(name) for name in total_cols
    )
    # Safe to broadcast: one row per partition, bounded by the number of shuffle partitions.
    return local_totals_df.join(broadcast(offsets_df), "range").select(
        *df.columns, *global_totals
    )


def _accumulate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_rows = n_words = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        numbered_batch = batch.append_column(
            "position", pa.array(np.arange(1, len(sizes) + 1) + n_rows)
        )
        yield numbered_batch.append_column("total", pa.array(sizes.cumsum() + n_words))
        n_rows = n_rows + len(sizes)
        n_words = n_words + sizes.sum()
