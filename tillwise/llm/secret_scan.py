"""Incrementally scan every version of every file for secrets, using only built-in Spark functions.

A text is identified by its SHA-256 (its *blob*), and a rule by a hash of its definition (its *version*). A ledger
records which rule versions have scanned which blobs, along with their findings. A scan processes only the pairs missing
from the ledger, so unchanged files are skipped and only new or modified rules run on existing blobs. The ledger
stores positions, never the secrets themselves.

Hashes are checked against the ledger before any text is shuffled, so the cost of a rescan scales with what changed.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillwise.llm.corpus import let, pack_row, text_or_empty
from tillwise.llm.workspace import Workspace
from tillwise.operators.skew import prefilter_by_join_keys
from tillwise.session import stage
from tillwise.sources.storage import PartLog

LEDGER_SCHEMA = "blob string, rule_versions array<string>, findings array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    A match is reported only if its capturing `group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Match a PEM or ASCII-armoured key through its END line. For a truncated key, match the Base64 lines after the header.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}|(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{{16,}}+)*+"
# Common key and token formats, and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_BODY})"),
    SecretRule(
        "service_token",
        r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{4,}+@"),
)


class SecretLedger:
    """A scan ledger stored in a folder. Each scan with new work appends one part, visible only once fully written."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._log = PartLog(spark, folder, LEDGER_SCHEMA)
        self._rules = list(dict.fromkeys(rules))

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return every input row with `text` dropped and `blob` and `findings` added.

        A finding holds the `kind`, `start` and `end` (exclusive) of a full match, in code points. Findings are sorted
        by start, then by rule order. A null text is treated as empty, and texts are never truncated. Duplicate rows
        and identical texts are scanned once and all receive the findings. Other columns, such as a path or commit,
        are preserved unless they are named `blob` or `findings`. Empty input produces empty output.
        """
        with Workspace(file_versions.sparkSession) as workspace:
            blobs = workspace.store(self._blobs(file_versions))
            self._record(file_versions, blobs)
            # Materialize the findings so Spark can split a skewed blob's rows across several tasks in the join.
            findings = stage(self._findings(blobs))
        rows = file_versions.select(pack_row(), _blob_hash())
        rows = rows.withColumn(
            "row", col("row").withField("blob", col("blob")).dropFields("text")
        )
        output_row = col("row").withField("findings", coalesce("findings", array()))
        return (
            rows.join(findings, "blob", "left")
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def record(self, file_versions: DataFrame) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return the newly appended entries.

        Read the result before the next scan, which may compact its part into a larger one.
        """
        with Workspace(file_versions.sparkSession) as workspace:
            return self._record(
                file_versions, workspace.store(self._blobs(file_versions))
            )

    def _blobs(self, file_versions: DataFrame) -> DataFrame:
        """Return each distinct blob with the `rule_versions` that have not scanned it yet."""
        scan_history = (
            self._log.read()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        pending_rules = array_except(
            lit([rule.version for rule in self._rules]), coalesce("seen", array())
        )
        blobs = file_versions.select(_blob_hash()).distinct()
        return blobs.join(scan_history, "blob", "left").select(
            "blob", pending_rules.alias("rule_versions")
        )

    def _record(self, file_versions: DataFrame, blobs: DataFrame) -> DataFrame:
        is_pending = size("rule_versions") > 0
        n_blobs, n_pending = blobs.agg(F.count("*"), count_if(is_pending)).first()
        if not n_pending:
            return self._log.read([])
        self._merge_parts()
        pending_blobs = blobs.filter(is_pending)
        texts = file_versions.select(_blob_hash(), text_or_empty().alias("text"))
        if n_pending < n_blobs:
            texts = prefilter_by_join_keys(texts, pending_blobs, "blob", n_pending)
        pending_texts = _one_text_per_blob(texts).join(
            pending_blobs.hint("merge"), "blob"
        )
        return self._log.append(f"0-{uuid.uuid4().hex}", self._entries(pending_texts))

    def _merge_parts(self) -> None:
        """Compact eight parts of a tier into one part of the next, keeping the part count logarithmic in the scans.

        A failure before the old parts are retired leaves duplicate entries, which do not affect results.
        """
        for tier in count():
            tier_parts = [
                part
                for part in self._log.parts()
                if int(part.rpartition("-")[0] or 0) == tier
            ]
            if len(tier_parts) < self._log.MERGED_AT_ONCE:
                return
            self._log.append(
                f"{tier + 1}-{uuid.uuid4().hex}", self._log.read(tier_parts)
            )
            self._log.retire(tier_parts)

    def _entries(self, pending_texts: DataFrame) -> DataFrame:
        """Build ledger entries. Each match's end offset is the running sum of gap and match lengths for its rule."""
        matches = pending_texts.select(
            "blob",
            "rule_versions",
            concat(*map(_find_rule_matches, self._rules)).alias("matches"),
        )
        exploded = matches.select("blob", "rule_versions", inline_outer("matches"))
        end_offset = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("blob", "rule").orderBy("number")
        )
        finding = when(
            col("counts"),
            struct("rule", (col("end") - col("length")).alias("start"), "end"),
        )
        grouped = exploded.withColumn("end", end_offset).groupBy(
            "blob", "rule_versions"
        )
        return grouped.agg(collect_list(finding).alias("findings"))

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Return the current rules' findings for these blobs, deduplicated since concurrent scans may record twice."""
        rule_position = array_position(
            lit([rule.version for rule in self._rules]), col("rule")
        ).cast("int")
        entries = (
            self._log.read()
            .filter("size(findings) > 0")
            .join(blobs.hint("merge"), "blob", "left_semi")
        )
        spans = (
            entries.select("blob", inline("findings"))
            .withColumn("number", rule_position)
            .filter("number > 0")
        )
        kinds = lit([rule.kind for rule in self._rules])

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["number"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        sorted_spans = sort_array(collect_set(struct("start", "number", "end")))
        return spans.groupBy("blob").agg(
            transform(sorted_spans, to_finding).alias("findings")
        )


def _blob_hash() -> Column:
    return sha2(text_or_empty(), 256).alias("blob")


def _one_text_per_blob(texts: DataFrame) -> DataFrame:
    """Deduplicate texts by blob. This is the only shuffle of texts, and duplicates are combined map-side first."""
    return texts.groupBy("blob").agg(any_value("text").alias("text"))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the length and preceding gap of each match in `text`, if the rule has not scanned the blob yet."""
    text, pattern = col("text"), lit(rule.pattern)

    def build_match_structs(extracted: Column) -> Column:
        def to_match_struct(match: Column, index: Column) -> Column:
            return struct(
                lit(rule.version).alias("rule"),
                index.alias("number"),
                length(extracted["gaps"][index]).alias("gap"),
                length(match).alias("length"),
                (
                    length(extracted["groups"][index] if rule.group else match)
                    >= rule.min_length
                ).alias("counts"),
            )

        return transform(extracted["matches"], to_match_struct)

    fields = [
        regexp_extract_all(text, pattern, 0).alias("matches"),
        split(text, pattern).alias("gaps"),
    ]
    if rule.group:
        fields.append(regexp_extract_all(text, pattern, rule.group).alias("groups"))
    should_extract = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(should_extract, let(struct(*fields), build_match_structs)).otherwise(
        array()
    )
