"""The corpus operators with their production parameters, as functions of `(spark, data_dir)`.

Each query runs over a full table, and most return one row per document. Where an operator returns texts,
IDs or spans, most queries report a digest instead, so that runs can be compared without the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    posexplode,
    sha2,
    transform,
    when,
)

from bellsift.llm.corpus import read_corpus
from bellsift.llm.decontamination import find_contamination
from bellsift.llm.language_id import LanguageModel, identify_languages
from bellsift.llm.line_dedup import remove_repeated_lines
from bellsift.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from bellsift.llm.packing import tokenize_and_split, pack_pieces
from bellsift.llm.quality import evaluate_quality
from bellsift.llm.secret_scan import BASE_RULES, SecretLedger
from bellsift.llm.simhash import find_near_duplicate_groups
from bellsift.llm.substring_dedup import remove_repeated_passages
from bellsift.llm.suffix_dedup import remove_repeated_bytes
from bellsift.llm.token_alignment import (
    TokenizerPair,
    align_documents,
    count_links,
    tokenize,
)
from bellsift.llm.tokenization import JsonTokenizer, LowerCaseTokenizer, PieceTokenizer
from bellsift.llm.whitening import (
    Whitening,
    exact_squared_deviation,
    is_finite,
    quantize,
)
from bellsift.runtime.workspace import materialize, resolve_output_dir

LANGUAGE_FOLDS = 5
SEQUENCE_TOKENS = 4096
END_ID = 1


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest ID in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    groups_df = find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, radius=2
    )
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base-rule findings.

    Runs that share an `output_dir` are incremental: only previously unseen texts are scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, resolve_output_dir(spark, output_dir, "secret-ledger"))
    return ledger.scan(read_corpus(spark, data_dir)).select(
        "location.doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller ID, and report per-document stats."""
    deduped_df = remove_repeated_passages(read_corpus(spark, data_dir), window=50)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document, with source weights cycling 1, 2, 3 and at most three epochs."""
    sizes_df = compute_document_sizes(read_corpus(spark, data_dir))
    usage_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, (1, 2, 3)), epochs=3
    ).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as `held_out`."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions_df = identify_languages(docs, LanguageModel.fit(docs.where(~held_out)))
    n_spans = array_size("spans").cast("bigint")
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_spans.alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept under the cutoff calibrated for its language."""
    quality_df = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "worst_rule", "excess", "cutoff"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 10-gram, and which items matched."""
    report_df = find_contamination(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=10,
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and report per-document stats."""
    deduped_df = remove_repeated_bytes(read_corpus(spark, data_dir), min_length=200)
    n_spans = array_size("spans").cast("bigint").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, and count those removed in runs of three or more."""
    deduped_df = remove_repeated_lines(read_corpus(spark, data_dir), min_lines=3)
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text", "n_in_runs")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into 4096-token sequences and return the placement of each piece."""
    tokenizer = LowerCaseTokenizer.read("word_bpe_49k.json", tokenizer_dir)
    pieces_df = tokenize_and_split(
        read_corpus(spark, data_dir), tokenizer, SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and report how frequent the links are."""
    tokenizers = TokenizerPair(
        JsonTokenizer.read(
            "byte_bpe_50k.json", tokenizer_dir, leading_space=True, plain_specials=True
        ),
        PieceTokenizer.read("piece_bpe_32k.model", tokenizer_dir),
    )
    tokens = materialize(tokenize(read_corpus(spark, data_dir), tokenizers))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return (
        align_documents(tokens, count_links(tokens, tokenizers))
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each finite embedding.

    Embeddings are quantized in steps of 1/256, and the model is fitted on the distinct vectors.
    """
    finite_df = read_corpus(spark, data_dir, "embeddings").where(is_finite("embedding"))
    vectors_df = finite_df.select("vec_id", quantize("embedding", 256).alias("x"))
    distinct_df = materialize(vectors_df.select("x").distinct())
    model = Whitening.fit(distinct_df, "x", components=4)
    with_deviation_df = vectors_df.withColumn(
        "deviation", exact_squared_deviation(distinct_df, "x")
    )
    return with_deviation_df.select(
        "*", posexplode(model.apply("x")).alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error(distinct_df, "x")).alias("identity_error"),
    )
