"""Incremental secret scanning of all file versions, backed by a ledger of previous scans.

The content of a file version (its blob) is keyed by SHA-256, and a rule by a hash of its
definition. The ledger records which rule versions each blob has been scanned with, and their
findings. A run scans only the missing (blob, rule) pairs, once each regardless of how many paths
share the blob, and joins the findings back to all paths. The ledger stores offsets, never the
secrets themselves. Implemented entirely in Spark SQL.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from parcelworth.operators.columns import column
from parcelworth.operators.joins import join_on
from parcelworth.sources.storage import exists, new_scratch_dir, materialize_parquet

_FINDINGS_SCHEMA = "array<struct<rule_version: long, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<long>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping, non-empty matches of a Java regex.

    A match is discarded, without retrying, if its capture `group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the rule definition, so that editing a rule triggers a rescan of every blob."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]++:[^\s:/@]++@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Update the ledger and return the secrets that the given rules find in each file version.

    `path_columns` identify a file version, e.g. repository, path and commit. Without `ledger_dir`,
    a new ledger is created in shared storage. The result has one row per input row: the path
    columns, `blob` in hex, and `secrets`. Each secret has a `kind` and zero-based code point offsets
    `start` and `end` (exclusive). Secrets are ordered by start and then by rule.

    Null text is treated as an empty blob, and long texts are never truncated. Paths may be null or
    duplicated. Other columns are ignored. Empty input returns no rows. Ledger rows are
    self-contained, so an interrupted or repeated run neither loses nor duplicates findings.
    """
    spark = file_versions.sparkSession
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    ledger_dir = ledger_dir or new_scratch_dir(spark, "secret-ledger")
    text = coalesce(column(text_column), lit(""))
    blobs = file_versions.select(
        struct(*map(column, path_columns)).alias("path"),
        unhex(sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    paths = materialize_parquet(blobs.drop("text"), "blob-paths")
    pending = materialize_parquet(
        _find_pending_scans(paths, read_ledger(spark, ledger_dir), rules),
        "unseen-blobs",
    )
    if not pending.isEmpty():
        # Adding the path to the join key avoids skew on frequent blobs and selects a single copy.
        join_keys = ["blob", "path_hash"]
        texts = blobs.select("blob", xxhash64("path").alias("path_hash"), "text")
        texts = texts.join(pending, join_keys).dropDuplicates(join_keys)
        _scan(texts, rules).write.mode("append").parquet(ledger_dir)

    findings = _get_current_findings(read_ledger(spark, ledger_dir), rules)
    secrets = coalesce("secrets", array().cast(findings.schema["secrets"].dataType))
    path_findings = join_on(paths, findings, on="blob", how="left", few_matches=True)
    return path_findings.select(
        "path.*", lower(F.hex("blob")).alias("blob"), secrets.alias("secrets")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with its `rule_versions` and `findings`."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(
        *[ledger_dir] * exists(spark, ledger_dir)
    )


def _rule_versions_array(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<long>")


def _find_pending_scans(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that need scanning, each with its missing `rule_versions` and one path hash."""
    blobs = paths.groupBy("blob").agg(F.min(xxhash64("path")).alias("path_hash"))
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    missing_versions = coalesce(
        array_except(_rule_versions_array(rules), "seen"), _rule_versions_array(rules)
    )
    candidates = (
        blobs.join(scanned, "blob", "left")
        .withColumn("rule_versions", missing_versions)
        .drop("seen")
    )
    return candidates.filter(size("rule_versions") > 0)


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan texts into new ledger rows. End offsets are running sums of gap and match lengths."""
    matches = inline_outer(concat(*(_match_rule(rule) for rule in rules)))
    matches_by_blob = texts.select("blob", "rule_versions", matches).repartition("blob")
    match_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    end = F.sum(col("gap") + col("length")).over(
        match_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        matches_by_blob.withColumn("end", end)
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("is_secret"), finding)).alias("findings"))
    )


def _match_rule(rule: Rule) -> Column:
    """Return the length of each match and of the gap before it, if the rule is pending."""
    text, pattern = col("text"), lit(rule.pattern)
    version = lit(rule.version).cast("long")
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("checked"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            version.alias("rule_version"),
            index.alias("place"),
            length(segment.gap).alias("gap"),
            length(segment.whole).alias("length"),
            (length(segment.checked) >= rule.min_length).alias("is_secret"),
        )

    has_match = array_contains("rule_versions", version) & text.rlike(rule.pattern)
    return when(has_match, transform(segments, to_match_struct)).otherwise(array())


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's `secrets`, ignoring ledger findings from edited or removed rules."""
    findings = ledger.select("blob", inline("findings")).withColumn(
        "rule",
        array_position(_rule_versions_array(rules), col("rule_version")).cast("int"),
    )
    kinds = lit([rule.kind for rule in rules])
    secrets = transform(
        sort_array(collect_set(struct("start", "rule", "end"))),
        lambda finding: struct(
            element_at(kinds, finding.rule).alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        ),
    )
    return findings.filter("rule > 0").groupBy("blob").agg(secrets.alias("secrets"))
