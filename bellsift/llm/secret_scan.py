"""Incremental secret scanning over versioned texts, implemented with DataFrame functions only.

Each text version is content-addressed by its SHA-256 as a *blob*. A ledger records which blobs have
been scanned with which rule versions, along with the findings. A scan processes only the (blob, rule
version) pairs missing from the ledger, so unchanged texts, duplicates and reverts cost only a hash,
and changing one rule doesn't rerun the others. The ledger stores offsets, never the secrets.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    from_json,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bellsift.functions import let
from bellsift.operators.joins import lookup_join
from bellsift.runtime.folders import Folder
from bellsift.runtime.workspace import materialize

_LEDGER_SCHEMA = (
    "blob_id string, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, using the leftmost, non-overlapping matches of a Java regex.

    The pattern must never match the empty string. A match is reported if its capture `group` has at least
    `min_length` characters. Shorter matches are not reported but still consume their input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus PEM private key headers, JSON Web Tokens and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


class SecretLedger:
    """An append-only Parquet table in which each row records one blob scan and its findings.

    An interrupted scan therefore leaves no partial entries, and the next scan processes the remaining blobs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        """Return all recorded scans: `blob_id`, the `rule_versions` that were run and their `findings`."""
        if not Folder(self.spark, self.path).has():
            return (
                self.spark.range(0)
                .select(from_json(lit("{}"), _LEDGER_SCHEMA).alias("entry"))
                .select("entry.*")
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(
        self,
        versions: DataFrame,
        location_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Update the ledger for the given versions of `text` and return the findings for each.

        Returns a `location` struct of the `location_cols` (such as path and revision), `blob_id` and the
        `findings` (kind, start, end) for the given rules, sorted by start offset and then by rule order.
        Offsets are zero-based code point positions, and the end is exclusive.

        Returns one row per input row, including duplicates and rows with a null location. Null text is
        treated as the empty blob. Other columns are ignored.
        Long texts are never truncated, and empty input produces empty output.
        """
        text = coalesce(col("text").cast("string"), lit(""))
        blobs = versions.select(
            struct(*location_cols).alias("location"), text.alias("text")
        ).withColumns({"blob_id": sha2("text", 256), "holder": xxhash64("location")})
        blob_locations = materialize(blobs.drop("text"))
        pending = materialize(self._unseen(blob_locations, rules))
        if not pending.isEmpty():
            _build_ledger_entries(
                blobs.join(pending, ["blob_id", "holder"]), rules
            ).write.mode("append").parquet(self.path)
        report = lookup_join(blob_locations, self._findings(rules), ["blob_id"], "left")
        return report.select(
            "location", "blob_id", coalesce("findings", array()).alias("findings")
        )

    def _unseen(
        self, blob_locations: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return blobs with pending `rule_versions`, each with one location hash (`holder`) to read its text from."""
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        pending_versions = array_except(
            _rule_versions(rules), coalesce("seen", array())
        )
        return (
            blob_locations.groupBy("blob_id")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob_id", "left")
            .select("blob_id", "holder", pending_versions.alias("rule_versions"))
            .where(array_size("rule_versions") > 0)
        )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's sorted findings for the given rules, omitting blobs that have none."""
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")

        def format_finding(finding: Column) -> Column:
            kind = element_at(kinds, finding["rule_no"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        sorted_findings = sort_array(collect_set(struct("start", "rule_no", "end")))
        return (
            self.entries()
            .select("blob_id", inline("findings"))
            .withColumn(
                "rule_no",
                array_position(_rule_versions(rules), col("rule_version")).cast("int"),
            )
            .where("rule_no > 0")
            .groupBy("blob_id")
            .agg(transform(sorted_findings, format_finding).alias("findings"))
        )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in `text` if the rule is pending for that row.

    Each match has its length (`width`) and the distance from the previous match's end to its own end (`step`).
    """

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, array_size(matches))
        groups = (
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        parts = arrays_zip(
            gaps.alias("gap"), matches.alias("match"), groups.alias("group")
        )
        return when(array_size(matches) > 0, transform(parts, build_match_struct))

    def build_match_struct(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            (length(part["gap"]) + length(part["match"])).alias("step"),
            length(part["match"]).alias("width"),
            (length(part["group"]) >= rule.min_length).alias("counts"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending,
        let(regexp_extract_all("text", lit(rule.pattern), 0), measure_matches),
    )


def _build_ledger_entries(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build one ledger row per blob. Offsets use running sums, so the cost stays linear for texts with many matches."""
    matches = flatten(
        array_compact(array(*map(_find_rule_matches, dict.fromkeys(rules))))
    )
    offset_window = Window.partitionBy("blob_id", "match.rule_version").orderBy("place")
    finding = struct(
        "match.rule_version", (col("end") - col("match.width")).alias("start"), "end"
    )
    return (
        blobs.select("blob_id", "rule_versions", matches.alias("matches"))
        .dropDuplicates(["blob_id"])
        .select(
            "blob_id",
            "rule_versions",
            posexplode_outer("matches").alias("place", "match"),
        )
        .withColumn("end", F.sum("match.step").over(offset_window))
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("match.counts"), finding)).alias("findings"))
    )
