"""Incremental secret scanning across all versions of all files.

Each version is a blob keyed by the SHA-256 of its text. A ledger records which rule versions have
been run on which blobs, along with their findings. A run scans only the pairs missing from the
ledger, so an unchanged or copied file is only hashed, and changing a rule reruns only that rule.
The ledger stores the offsets of findings, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from clicksieve.llm.expressions import content_hash, text_or_empty
from clicksieve.operators.joins import keep_matching
from clicksieve.settings import BROADCAST_ROWS
from clicksieve.sources.stored import SnapshotTable
from clicksieve.sources.workspace import checkpoint_rows

FINDINGS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, rule: string>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Findings are its leftmost non-overlapping matches.

    A match is dropped if its ``secret_group`` has fewer than ``least_length`` characters. The
    pattern is a Java regular expression, and must not match the empty string.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of private keys, JWTs, passwords in URLs, and GitHub and Slack tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Rule(
        "url_password",
        r"://[^\s/:@]{1,128}:([^\s/@]{1,128})@",
        secret_group=1,
        least_length=4,
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def open_ledger(spark: SparkSession, ledger_dir: str) -> SnapshotTable:
    """Open the ledger table of scanned rule versions and their findings, per run and blob."""
    return SnapshotTable(spark, ledger_dir, LEDGER_SCHEMA)


def _find_matches(rule: Rule) -> Column:
    """Return a rule's matches in order, each with its length and gap from the previous match."""
    text, pattern = col("text"), lit(rule.pattern)

    def to_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            lit(rule.kind).alias("kind"),
            index.alias("number"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["secret"]) >= rule.least_length).alias("is_secret"),
        )

    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )
    should_scan = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(should_scan, transform(segments, to_match_struct)).otherwise(array())


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rules`` and return ledger rows."""
    matches = blobs.select(
        "blob", "rules", inline_outer(concat(*map(_find_matches, rules)))
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    finding = struct((col("end") - col("length")).alias("start"), "end", "kind", "rule")
    findings = collect_list(when(col("is_secret"), finding))
    return with_offsets.groupBy("blob", "rules").agg(findings.alias("findings"))


def update_ledger(
    versions: DataFrame, ledger: SnapshotTable, rules: Sequence[Rule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return their count.

    Each run commits atomically, so an interrupted run is safe to retry.
    """
    rules = list(dict.fromkeys(rules))
    texts = versions.select(text_or_empty().alias("text"))
    blobs = texts.withColumn("blob", content_hash(col("text")))
    input_keys = blobs.select("blob", lit(None).alias("rules"))
    history = input_keys.unionByName(ledger.read().select("blob", "rules")).groupBy(
        "blob"
    )
    active_rules = array(*(lit(rule.version) for rule in rules)).cast("array<string>")
    missing = history.agg(
        bool_or(col("rules").isNull()).alias("is_met"),
        array_except(active_rules, flatten(collect_list("rules"))).alias("rules"),
    )
    pending = checkpoint_rows(
        missing.where(col("is_met") & (size("rules") > 0)).drop("is_met")
    )
    num_pending_blobs, num_pending_pairs = pending.agg(
        count("*"), F.sum(size("rules"))
    ).first()
    if not num_pending_blobs:
        return 0
    # For a small incremental update, filter during the scan so that only pending texts are shuffled.
    if ledger.latest().number and num_pending_blobs <= BROADCAST_ROWS.of(
        versions.sparkSession
    ):
        blobs = keep_matching(blobs, pending.select("blob"), num_pending_blobs)
    ledger.append(
        uuid.uuid4().hex,
        _scan(blobs.dropDuplicates(["blob"]).join(pending, "blob"), rules),
    )
    return num_pending_pairs


def scan_secrets(
    versions: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add each row's ``blob`` content hash and the rules' ``findings`` in its ``text``.

    Each row is one version of one file; identifying columns, such as path and revision, pass
    through. Findings are sorted by offset and have ``start`` and ``end`` (zero-based code points,
    end exclusive), ``kind`` and ``rule``. Findings from inactive rule versions are excluded.

    A null text is treated as empty and has no findings. Duplicate rows, and rows with nulls in
    other columns, each get their blob's findings. Long texts are scanned in full. Input columns
    named ``blob`` or ``findings`` are replaced.
    """
    ledger = open_ledger(versions.sparkSession, ledger_dir)
    update_ledger(versions, ledger, rules)
    findings = ledger.read().select("blob", explode("findings").alias("finding"))
    active_findings = findings.where(
        col("finding.rule").isin([rule.version for rule in rules])
    )
    by_blob = active_findings.groupBy("blob").agg(
        sort_array(collect_set("finding")).alias("findings")
    )
    hashed_versions = versions.drop("findings").withColumn(
        "blob", content_hash(text_or_empty())
    )
    # Checkpoint the right side so that AQE can split the skew when many paths share one blob.
    joined = hashed_versions.join(checkpoint_rows(by_blob), "blob", "left")
    return joined.withColumn(
        "findings", coalesce("findings", array().cast(FINDINGS_TYPE))
    )
