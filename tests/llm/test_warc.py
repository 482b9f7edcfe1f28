import gzip
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bellsift.llm.fixity import (
    ARCHIVE,
    RECORD,
    ROOT,
    build_merkle_tree,
    find_differing_nodes,
    locate_corruption,
)
from bellsift.llm.warc import (
    iter_files,
    iter_extents,
    read_archives,
    read_records,
    write_archives,
)
from tests.llm import made_up
from tests.llm.brute_force import collect_row_counts

PAGE_SCHEMA = "page_id bigint, url string, html string"
FILE_SCHEMA = pa.schema({"archive": pa.string(), "content": pa.binary()})
FINDING_COLUMNS = ("replica", "archive", "offset", "verdict")


def record(number: int) -> bytes:
    """Build a 10,000-byte WARC record. The record and all corruption in these tests are synthetic."""
    header = f"WARC/1.0\r\nWARC-Target-URI: http://site.example/{number:04d}\r\nContent-Length: 9919\r\n\r\n"
    return (header + made_up.make_text(number, 3000)[:9919] + "\r\n\r\n").encode()


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


VALID_ARCHIVES = {
    name: b"".join(map(record, range(start, start + 60)))
    for name, start in (("a", 0), ("b", 100), ("c", 200))
}


@pytest.fixture
def trees(spark, tmp_path):
    def build_tree(name, files):
        table = pa.Table.from_pylist(
            [dict(zip(FILE_SCHEMA.names, file)) for file in files], FILE_SCHEMA
        )
        chunks_df = spark.createDataFrame(table).withColumns(
            {"size": F.length("content"), "node": lit("clash")}
        )
        return build_merkle_tree(chunks_df, f"{tmp_path}/{name}")

    return lambda **replicas: {
        name: build_tree(name, files) for name, files in replicas.items()
    }


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    pages = [
        (page_id, f"http://site.example/{page_id}", text)
        for page_id, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    pages += [
        pages[3],
        (None, None, record(1).decode()),
        (20, "http://site.example/long", "long " * 3_500_000),
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).withColumn(
        "archive", lit("clash")
    )
    write_archives(
        pages_df, f"{tmp_path}/one", "2025-01-01T00:00:00Z", archive_bytes=7_000_000
    )
    write_archives(
        pages_df.repartition(2),
        f"{tmp_path}/two",
        "2025-01-01T00:00:00Z",
        archive_bytes=7_000_000,
    )
    first_output, second_output = (
        {path.name: path.read_bytes() for path in directory.glob("[!.]*")}
        for directory in tmp_path.iterdir()
    )
    assert first_output == second_output and len(first_output) == 3
    assert sum(
        gzip.decompress(content).count(b"WARC/1.1\r\n")
        for content in first_output.values()
    ) == len(pages)
    records = read_records(read_archives(spark, f"{tmp_path}/one")).collect()
    actual = Counter(
        (row.headers.get("warc-target-uri"), row.block.decode()) for row in records
    )
    assert actual == Counter((url, html or "") for _, url, html in pages)
    assert sum(row.length for row in records) == sum(map(len, first_output.values()))


@settings(max_examples=150, deadline=None, database=None)
@given(st.booleans(), st.integers(0, 10**6))
def test_single_bit_flip_corrupts_at_most_one_record(is_compressed, offset_seed):
    encoded_records = [
        gzip.compress(record(number), mtime=0) if is_compressed else record(number)
        for number in range(3)
    ]
    content = b"".join(encoded_records)
    extents = list(
        iter_extents([flip_bit(content, offset_seed % 120 * 251 % len(content))])
    )
    assert [extent.length for extent in extents] == list(map(len, encoded_records))
    assert sum(not extent.records for extent in extents) <= 1


@pytest.mark.parametrize("piece_bytes", [1, 5, 4096])
def test_extents_are_independent_of_chunk_size(piece_bytes):
    parts = [
        b"WARC/1.0 junk",
        record(0),
        gzip.compress(record(1)),
        b"\0" * 20_000,
        record(2),
        record(3)[:50],
    ]
    content = b"".join(parts)
    extents = list(
        iter_extents(
            content[start : start + piece_bytes]
            for start in range(0, len(content), piece_bytes)
        )
    )
    assert extents == list(iter_extents([content]))
    assert [(extent.length, len(extent.records)) for extent in extents] == list(
        zip(map(len, parts), [0, 1, 1, 0, 1, 0])
    )


def test_large_file_is_read_with_bounded_memory():
    chunks = [record(0)] * 3000 + [b"\0" * 10_000] * 3000
    tracemalloc.start()
    total_bytes = sum(extent.length for extent in iter_extents(chunks))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 60_000_000 and peak_bytes < 500_000


def test_files_are_read_losslessly_in_small_chunks_even_if_larger_than_a_partition(
    spark, tmp_path
):
    compressed = b"".join(gzip.compress(record(number)) for number in range(60))
    files = {
        "plain.warc": VALID_ARCHIVES["a"],
        "cut.warc": VALID_ARCHIVES["b"] + b"WARC/1.",
        "packed.warc.gz": compressed,
        "empty.warc": b"",
    }
    files["damaged.warc.gz"] = b"\xff junk" + flip_bit(compressed, 30_000)[:-9]
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    chunks_df = read_archives(session, str(tmp_path))
    assert chunks_df.agg(F.max(F.length("content"))).first()[0] <= 10_000
    reassembled = {
        name: b"".join(content)
        for name, content in iter_files(chunks_df.toArrow().to_batches())
    }
    assert reassembled == {name: content for name, content in files.items() if content}
    expected = Counter(
        (name, *extent[:2])
        for name, content in files.items()
        for extent in iter_extents([content])
    )
    assert (
        collect_row_counts(read_records(chunks_df), "archive", "offset", "length")
        == expected
    )


def test_corruption_is_located_by_majority_vote(trees):
    corrupted = {
        **VALID_ARCHIVES,
        "a": flip_bit(flip_bit(VALID_ARCHIVES["a"], 35_000), 400_000),
        "d": record(0),
    }
    truncated = {"a": VALID_ARCHIVES["a"], "b": VALID_ARCHIVES["b"][:-15_000]}
    findings_df = locate_corruption(
        trees(
            one=VALID_ARCHIVES.items(), two=corrupted.items(), three=truncated.items()
        )
    )
    expected = [
        ("two", "a", 30_000, "altered"),
        ("two", "a", 400_000, "unreadable"),
        ("two", "d", 0, "extra"),
    ]
    expected += [
        ("three", "b", 580_000, "unreadable"),
        ("three", "b", 590_000, "missing"),
    ]
    expected += [
        ("three", "c", offset, "missing") for offset in range(0, 600_000, 10_000)
    ]
    assert collect_row_counts(findings_df, *FINDING_COLUMNS) == Counter(expected)
    assert set(collect_row_counts(findings_df, "length")) == {(10_000,)}
    missing_row = findings_df.where("archive = 'b' AND verdict = 'missing'").first()
    assert (missing_row.length, missing_row.target_uri, missing_row.repair_from) == (
        10_000,
        "http://site.example/0159",
        "one",
    )


def test_shifted_records_are_reported_as_a_single_move_not_corruption(trees):
    intact = {
        **VALID_ARCHIVES,
        "twins": record(0) + record(1) + record(2) + record(1),
        "swapped": record(0) + record(1),
    }
    shifted = {
        "a": VALID_ARCHIVES["a"][:25_000] + b"seven b" + VALID_ARCHIVES["a"][25_000:],
        "b": VALID_ARCHIVES["b"][:50_000] + VALID_ARCHIVES["b"][60_000:],
        "c": record(999) + VALID_ARCHIVES["c"],
        "twins": record(1) + record(2),
        "swapped": record(1) + record(0),
    }
    findings_df = locate_corruption(
        trees(one=intact.items(), two=shifted.items(), three=intact.items())
    )
    expected = [
        ("a", 20_000, "unreadable", 10_007, None),
        ("a", 30_007, "moved", 570_000, 7),
    ]
    expected += [
        ("b", 50_000, "missing", 10_000, None),
        ("b", 50_000, "moved", 540_000, -10_000),
    ]
    expected += [
        ("c", 0, "extra", 10_000, None),
        ("c", 10_000, "moved", 600_000, 10_000),
    ]
    expected += [("twins", offset, "missing", 10_000, None) for offset in (0, 30_000)]
    expected += [("twins", 0, "moved", 20_000, -10_000)]
    expected += [
        ("swapped", 0, "moved", 10_000, -10_000),
        ("swapped", 10_000, "moved", 10_000, 10_000),
    ]
    assert collect_row_counts(
        findings_df, *FINDING_COLUMNS, "length", "shift"
    ) == Counter(("two", *row) for row in expected)


def test_merkle_traversal_follows_single_branch_to_disputed_record(trees):
    replicas = trees(
        one=VALID_ARCHIVES.items(),
        two={**VALID_ARCHIVES, "b": flip_bit(VALID_ARCHIVES["b"], 555_555)}.items(),
    )
    visited = {
        level: {row.node for row in nodes_df.collect()}
        for level, nodes_df in find_differing_nodes(replicas)
    }
    assert all(len(nodes) == 1 for nodes in visited.values())
    assert (visited[ARCHIVE], visited[1], visited[RECORD]) == (
        {"b@0"},
        {"b@524288"},
        {"b@550000"},
    )
    assert collect_row_counts(locate_corruption(replicas), *FINDING_COLUMNS) == {
        (name, "b", 550_000, "disputed"): 1 for name in replicas
    }


def test_identical_replicas_are_compared_only_at_the_root(trees):
    edge_case_files = [
        *reversed(VALID_ARCHIVES.items()),
        ("a", VALID_ARCHIVES["a"]),
        ("empty", b""),
        (None, None),
    ]
    replicas = trees(one=VALID_ARCHIVES.items(), two=edge_case_files)
    assert [level for level, _ in find_differing_nodes(replicas)] == [ROOT]
    assert locate_corruption(replicas).collect() == []


def test_empty_collections(spark, trees, output_dir):
    write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), output_dir, "2025-01-01T00:00:00Z"
    )
    assert read_records(read_archives(spark, output_dir)).collect() == []
    replicas = trees(one=[], two=[], three=[("a", b"no record")])
    assert collect_row_counts(locate_corruption(replicas), *FINDING_COLUMNS) == {
        ("three", "a", 0, "unreadable"): 1
    }
    assert (
        locate_corruption({name: replicas[name] for name in ("one", "two")}).collect()
        == []
    )


def test_corruption_is_located_in_nested_directories_with_duplicate_file_names(
    spark, tmp_path
):
    paths = ["top.warc", "seg 1+%/in.warc", "crawl=2/deep/in.warc"]
    for replica in ("one", "t w#o", "three"):
        for path in paths:
            (tmp_path / replica / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / path).write_bytes(VALID_ARCHIVES["a"])
    (tmp_path / "three" / paths[1]).write_bytes(flip_bit(VALID_ARCHIVES["a"], 35_000))
    replicas = {
        path.name: read_archives(spark, str(path)) for path in tmp_path.iterdir()
    }
    trees = {
        name: build_merkle_tree(chunks_df, f"{tmp_path}/trees/{name}")
        for name, chunks_df in replicas.items()
    }
    assert collect_row_counts(locate_corruption(trees), *FINDING_COLUMNS) == {
        ("three", paths[1], 30_000, "altered"): 1
    }


def compress_single_member(chunks):
    compressor = zlib.compressobj(0, wbits=31)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


@pytest.mark.parametrize("length", [b"150000000", b"9" * 18, None])
def test_memory_is_bounded_for_invalid_content_length_or_single_gzip_member(length):
    chunks = [record(0).replace(b"9919", length or b"9919", 1), *[record(1)] * 20_000]
    tracemalloc.start()
    readable_counts = Counter(
        bool(extent.records)
        for extent in iter_extents(chunks if length else compress_single_member(chunks))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        readable_counts == ({False: 1, True: 20_000} if length else {True: 1})
        and peak_bytes < 20_000_000
    )


def test_nested_archive_is_treated_as_record_content():
    inner = (
        VALID_ARCHIVES["a"]
        + gzip.compress(record(1))
        + b"WARC/1.0\r\nContent-Length: 99999\r\n\r\n"
    )
    outer = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(inner), inner)
    for junk in (b"x" * size for size in range(65_520, 65_540)):
        parts = [junk, outer, gzip.compress(outer, 0), record(2)]
        extents = list(iter_extents([b"".join(parts)], with_blocks=True))
        assert [extent[1:3] for extent in extents] == [
            (len(part), sha256(part).digest()) for part in parts
        ]
        assert [
            [warc_record.block for warc_record in extent.records]
            for extent in extents[:3]
        ] == [[], [inner], [inner]]


@pytest.mark.parametrize("copies", [3, 5])
def test_random_corruption_verdicts_match_per_record_majority_vote(trees, copies):
    def corrupt_records(content):
        """Split an archive into records, randomly dropping trailing ones and flipping a bit in some blocks."""
        records = [
            content[start : start + 10_000] for start in range(0, len(content), 10_000)
        ]
        retained_records = records[: rng.choice([60, 60, 55, 30])]
        return [
            (
                flip_bit(record_bytes, rng.choice([500, 9000]))
                if rng.random() < 0.15
                else record_bytes
            )
            for record_bytes in retained_records
        ]

    rng, expected = Random(copies), Counter()
    replicas = {
        f"site {n}": {
            archive: corrupt_records(content)
            for archive, content in VALID_ARCHIVES.items()
        }
        for n in range(copies)
    }
    for archive, index in (
        (archive, index) for archive in VALID_ARCHIVES for index in range(60)
    ):
        versions = {
            name: b"".join(files[archive][index : index + 1])
            for name, files in replicas.items()
        }
        ((most_common_version, votes),) = Counter(versions.values()).most_common(1)
        for name, version in versions.items():
            if 2 * votes <= copies:
                expected[name, archive, 10_000 * index, "disputed"] += 1
            elif version != most_common_version:
                expected[
                    name,
                    archive,
                    10_000 * index,
                    (
                        "missing"
                        if not version
                        else "altered" if most_common_version else "extra"
                    ),
                ] += 1

    replica_files = {
        name: [(archive, b"".join(records)) for archive, records in files.items()]
        for name, files in replicas.items()
    }
    assert {"altered", "missing", "disputed"} <= {verdict for *_, verdict in expected}
    assert (
        collect_row_counts(locate_corruption(trees(**replica_files)), *FINDING_COLUMNS)
        == expected
    )
