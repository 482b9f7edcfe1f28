"""Report on a text corpus or pack it, scan a history of texts for secrets, or audit replicas of WARC archives."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from bellsift.llm import queries
from bellsift.llm.fixity import build_merkle_tree, locate_corruption
from bellsift.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from bellsift.llm.secret_scan import SecretLedger
from bellsift.llm.tokenization import JsonTokenizer, PieceTokenizer
from bellsift.llm.warc import read_archives
from bellsift.runtime.session import build_session
from bellsift.runtime.workspace import resolve_output_dir, scratch_scope

# The exit status of a scan or audit that ran to its end and found something.
EXIT_CODE_FINDINGS = 3

REPORTS = {
    "languages": queries.language_labels,
    "quality": queries.quality_verdicts,
    "repeated-lines": queries.line_dedup,
    "near-duplicates": queries.simhash_groups,
    "repeated-passages": queries.passage_dedup,
    "repeated-bytes": queries.byte_dedup,
    "benchmark-overlap": queries.benchmark_overlap,
    "source-mix": queries.source_mix,
    "token-alignment": queries.token_alignment,
    "whitened-embeddings": queries.whitened_embeddings,
}


def report(options: argparse.Namespace) -> int:
    """Apply one operator, with its usual parameters, and store its result."""
    REPORTS[options.name](build_session(), options.input).write.parquet(options.output)
    return 0


def pack(options: argparse.Namespace) -> int:
    """Tokenize documents and store them as packed training sequences."""
    kind = JsonTokenizer if options.tokenizer.endswith(".json") else PieceTokenizer
    docs = build_session().read.parquet(options.documents)
    pieces = tokenize_and_split(
        docs, kind.read(options.tokenizer, "."), options.capacity, options.end_id
    )
    assemble_sequences(pack_pieces(pieces, options.capacity)).write.parquet(
        options.output
    )
    return 0


def scan_secrets(options: argparse.Namespace) -> int:
    """Store where the versions of texts hold secrets, scanning only what the ledger has not seen."""
    spark = build_session()
    scanned = SecretLedger(spark, options.ledger).scan(
        spark.read.parquet(options.versions), options.located_by
    )
    return _write_findings(
        scanned.select("location", "blob_id", inline("findings")), options.output
    )


def audit_archives(options: argparse.Namespace) -> int:
    """Store where the replicas of a WARC collection are damaged, and which of them can repair it."""
    spark = build_session()
    folders = dict.fromkeys([options.replica, *options.others])
    trees = {
        folder: build_merkle_tree(
            read_archives(spark, folder), resolve_output_dir(spark, None, "tree")
        )
        for folder in folders
    }
    return _write_findings(locate_corruption(trees), options.output)


def _write_findings(findings: DataFrame, path: str) -> int:
    findings.write.parquet(path)
    return (
        0 if findings.sparkSession.read.parquet(path).isEmpty() else EXIT_CODE_FINDINGS
    )


def _build_parser() -> argparse.ArgumentParser:
    epilog = f"A scan or an audit that finds something ends with status {EXIT_CODE_FINDINGS}."
    parser = argparse.ArgumentParser(
        prog="python -m bellsift.llm", description=__doc__, epilog=epilog
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[argparse.Namespace], int]) -> argparse.ArgumentParser:
        summary = action.__doc__
        options = commands.add_parser(
            action.__name__.replace("_", "-"), help=summary, description=summary
        )
        options.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        options.set_defaults(action=action)
        return options

    options = command(report)
    options.add_argument("name", choices=REPORTS)
    options.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and the other corpus tables",
    )

    options = command(pack)
    options.add_argument(
        "--documents", required=True, help="Parquet table with doc_id and text"
    )
    options.add_argument(
        "--tokenizer",
        required=True,
        help="a tokenizers .json or a SentencePiece .model file",
    )
    options.add_argument(
        "--end-id", type=int, required=True, help="the id that closes each document"
    )
    options.add_argument(
        "--capacity",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="most tokens in a sequence",
    )

    options = command(scan_secrets)
    options.add_argument(
        "--versions",
        required=True,
        help="Parquet table with a row and a text for each version",
    )
    options.add_argument(
        "--located-by",
        nargs="+",
        default=["doc_id"],
        help="columns that tell where a version lies",
    )
    options.add_argument(
        "--ledger",
        required=True,
        help="folder that keeps what has been scanned, from run to run",
    )

    options = command(audit_archives)
    options.add_argument("replica", help="folder of .warc and .warc.gz files")
    options.add_argument(
        "others", nargs="+", help="folders that should hold the same files"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    with scratch_scope(build_session()):
        return options.action(options)
