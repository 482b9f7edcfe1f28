from collections import Counter, defaultdict
from itertools import accumulate
from struct import pack

import pytest
from xxhash import xxh64_intdigest

from bellsift.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from bellsift.llm.queries import source_mix
from tests.llm import made_up
from tests.llm.brute_force import collect_row_counts, split_words

ROWS = [
    *(
        (doc_id, made_up.make_text(doc_id, 1 + doc_id % 9), "en", "B")
        for doc_id in range(300)
    ),
    *(
        (doc_id, made_up.make_text(doc_id, 5), "en", source)
        for doc_id in range(300, 400)
        for source in ("a", None)
    ),
    (400, "tiny source", "en", "é"),
    (401, None, "en", "😀"),
    (402, "", None, "a"),
    (None, "no id", "en", "a"),
]


def expected_targets(sizes):
    """Compute targets for cyclic weights 1, 2, 3, capping each at 3x its source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    capped = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def compute_source_sizes(rows):
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def chained_hash(*values):
    """Compute Spark's multi-column `xxhash64` over byte strings, seeding each hash with the previous one."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def expected_fair_queue(rows):
    """Return the expected stream as (doc_id, source, epoch, size) by sorting all document-epoch pairs."""
    sizes = compute_source_sizes(rows)
    candidates = []
    cumulative_sizes = Counter()
    scheduled = []
    targets = expected_targets(sizes)
    for doc_id, text, _, source in (row for row in rows if split_words(row[1])):
        doc_key = [
            pack("<q", value)
            for value in (doc_id, chained_hash(text.encode()))
            if value is not None
        ]
        for epoch in (1, 2, 3):
            sort_hash = chained_hash(*doc_key, pack("<i", epoch), pack("<i", 0))
            candidates.append(
                (epoch, sort_hash, doc_id, source, len(split_words(text)))
            )
    for epoch, sort_hash, doc_id, source, size in sorted(
        candidates, key=lambda entry: entry[:2]
    ):
        cumulative_sizes[source] += size
        scheduled.append(
            (
                (cumulative_sizes[source] / targets[source], sort_hash, source or ""),
                (doc_id, source, epoch, size),
            )
        )
    stream = [entry for _, entry in sorted(scheduled)]
    running_totals = accumulate(size for *_, size in stream)
    return [
        entry
        for entry, total in zip(stream, running_totals)
        if total <= sum(sizes.values())
    ]


def build_mix_plan(docs, **options):
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes), **options)


def test_stream_is_ordered_by_virtual_finish_time_and_stops_at_budget(
    documents, cluster_spark
):
    docs = documents([*ROWS, ROWS[0]], cluster_spark)
    mix = build_mix_plan(docs)
    sizes = compute_source_sizes(ROWS)
    targets = expected_targets(sizes)
    stream = mix.stream.orderBy("position").collect()
    cumulative_sizes = Counter()
    assert {row.source: row.target for row in mix.targets.collect()} == pytest.approx(
        targets
    )
    assert [row.position for row in stream] == list(range(1, len(stream) + 1))
    assert [row.finish for row in stream] == sorted(row.finish for row in stream)
    for row in stream:
        cumulative_sizes[row.source] += row.size
        assert row.finish == pytest.approx(
            cumulative_sizes[row.source] / targets[row.source]
        )
        assert row.epoch == -(-cumulative_sizes[row.source] // sizes[row.source])
    assert 0 <= sum(sizes.values()) - cumulative_sizes.total() < 9
    assert all(
        abs(cumulative_sizes[source] - target) <= 18
        for source, target in targets.items()
    )

    usage = mix.usage().collect()
    assert (
        len(usage) == len(ROWS)
        and sum(row.taken for row in usage) == cumulative_sizes.total()
    )
    mixed_df = mix.documents(docs.withColumnRenamed("weight", "position"))
    expected = Counter(
        (row.doc_id, row.source, row.position, row.epoch, "size", "document")
        for row in stream
    )
    assert (
        collect_row_counts(
            mixed_df, "doc_id", "source", "position", "epoch", "size", "document"
        )
        == expected
    )
    assert collect_row_counts(
        build_mix_plan(documents(ROWS[::-1])).stream
    ) == collect_row_counts(mix.stream)
    assert collect_row_counts(
        build_mix_plan(documents(ROWS), seed=1).stream
    ) != collect_row_counts(mix.stream)


def test_stream_order_matches_brute_force(documents, cluster_spark):
    stream = build_mix_plan(documents(ROWS, cluster_spark)).stream.orderBy("position")
    assert stream.select(
        "doc_id", "source", "epoch", "size"
    ).collect() == expected_fair_queue(ROWS)


def test_query_sampled_word_counts_match_brute_force(spark, sample_dir, sample):
    sampled_words = dict.fromkeys((doc_id for doc_id, *_ in sample), 0)
    for doc_id, *_, size in expected_fair_queue(sample):
        sampled_words[doc_id] += size
    assert collect_row_counts(
        source_mix(spark, sample_dir), "doc_id", "taken"
    ) == Counter(sampled_words.items())


def test_custom_weights_with_budget_larger_than_corpus(spark, documents):
    rows = [*ROWS, (403, made_up.make_text(0, 200_000), "en", "a")]
    weights = spark.createDataFrame(
        [("a", 2.0), (None, 0.5), ("B", 0.0), ("é", None)],
        "source string, weight double",
    )
    usage = (
        plan_mix(compute_document_sizes(documents(rows)), weights, 10**9, epochs=2)
        .usage()
        .collect()
    )
    assert all(row.taken == 2 * row.size * (row.source in ("a", None)) for row in usage)
    assert all(
        row.target == 2 * row.source_size * (row.source in ("a", None)) for row in usage
    )


def test_empty_input_returns_no_rows(documents):
    assert build_mix_plan(documents([])).usage().collect() == []


def test_query_meets_source_targets_within_tolerance(spark, sample_dir, sample):
    sizes = compute_source_sizes(sample)
    sampled_words = Counter()
    targets = expected_targets(sizes)
    rows_by_id = {row.doc_id: row for row in source_mix(spark, sample_dir).collect()}
    for doc_id, text, _, source in sample:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(targets[source]) and row.taken in [
            row.size * n_epochs for n_epochs in range(4)
        ]
        sampled_words[source] += row.taken
    max_doc_size = max(row.size for row in rows_by_id.values())
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size
        for source, target in targets.items()
    )


def test_text_column_is_shuffled_once(documents, cluster_spark, output_dir):
    documents(ROWS).write.parquet(output_dir)
    docs = cluster_spark.read.parquet(output_dir)
    sizes = compute_document_sizes(docs)
    mixed_df = plan_mix(sizes, assign_cyclic_weights(sizes)).documents(docs)
    plan_above_scan, _, scan = (
        mixed_df._jdf.queryExecution().executedPlan().toString().partition("FileScan")
    )
    assert "text#" in scan.splitlines()[0] and plan_above_scan.count("Exchange") == 1
