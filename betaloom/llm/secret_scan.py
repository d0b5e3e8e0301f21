"""Incremental secret scanning backed by a scan ledger.

Each document version is a content-addressed blob, and each rule is versioned by the hash of its definition. The ledger
records which rule versions have scanned each blob, along with their findings. A scan processes only the (blob, rule)
pairs missing from the ledger, then joins the findings back to every row with that blob. Duplicates, renames and
reverts therefore need no rescan, and changing a rule reruns only that rule. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    size,
    struct,
    transform,
)

from betaloom.filesystem import Location
from betaloom.llm.corpus import content_hash, unique_column_name, null_to_empty
from betaloom.llm.spans import as_span, find_matches, redact_rows, sort_by_key
from betaloom.runtime import (
    BROADCAST_BYTES,
    materialize_lookup_table,
    materialize,
    create_scratch_folder,
    get_input_size_bytes,
)

LEDGER_SCHEMA = "blob_id binary, scanned array<string>, findings array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose matches are secrets if capture group ``group`` has at least ``min_length`` characters.

    A finding spans the whole match. ``marker`` is a substring of every match, used as a cheap prefilter.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    marker: str = ""

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column, should_scan: Column) -> Column:
        def meets_min_length(match: Column) -> Column:
            secret = (
                regexp_extract(match.value, self.pattern, self.group)
                if self.group
                else match.value
            )
            return length(secret) >= self.min_length

        def to_finding(match: Column) -> Column:
            return struct(
                lit(self.version).alias("rule"),
                match.start.alias("start"),
                match.end.alias("end"),
            )

        matches = find_matches(
            text, self.pattern, only_if=should_scan & text.contains(self.marker)
        )
        return transform(F.filter(matches, meets_min_length), to_finding)


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", marker="AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials in standard formats: PEM keys, JSON web tokens, HTTP bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s++[A-Za-z0-9+/=]{40,}+)*+)",
        marker="PRIVATE KEY-----",
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", marker=".eyJ"
    ),
    SecretRule(
        "bearer",
        r"Bearer (?=[A-Za-z._~+/-]*+[0-9])[\w.~+/-]{20,}+=*+",
        marker="Bearer ",
    ),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", marker="://"),
)


class BlobScanLedger:
    """An append-only Parquet table of scan results. If no folder is given, it starts empty in scratch space.

    Each row holds the complete findings for its rule versions, so an interrupted scan leaves only valid rows. Rows
    written by more than one scan are deduplicated on read. The ledger stores offsets, never the secrets themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ):
        self.spark = spark
        self.folder = (
            Location(spark, folder)
            if folder
            else create_scratch_folder(spark, "ledger")
        )
        self.rules = {rule.version: rule for rule in rules}
        self.folder.make_folder()

    def entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder.uri)

    def _gathered(self, entries_df: DataFrame, column: str) -> DataFrame:
        """Merge the arrays in ``column`` into one deduplicated array per blob."""
        merged = array_distinct(flatten(collect_set(column)))
        return entries_df.groupBy("blob_id").agg(merged.alias(column))

    def unseen(
        self, df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return each distinct ``text`` that still needs scanning, with its ``blob_id`` and ``pending`` rule versions.

        Blob IDs are compared first. If the pending IDs fit in ``broadcast_bytes``, a broadcast join selects their texts
        and no fully scanned text is shuffled. If instead the previously scanned and duplicate IDs fit, as in a new
        corpus without duplicates, only their texts are shuffled. Otherwise all texts are shuffled once.
        """
        blobs_df = df.select(
            content_hash("text").alias("blob_id"), null_to_empty("text").alias("text")
        )
        scanned_df = materialize(self._gathered(self.entries(), "scanned"))
        pending_rules = array_except(
            lit(list(self.rules)), coalesce("scanned", array())
        ).alias("pending")

        def filter_pending(candidates_df: DataFrame) -> DataFrame:
            deduped_df = candidates_df.dropDuplicates(["blob_id"]).join(
                scanned_df, "blob_id", "left"
            )
            return deduped_df.select(*candidates_df.columns, pending_rules).filter(
                size("pending") > 0
            )

        if not scanned_df.isEmpty():
            pending_df = materialize(filter_pending(blobs_df.select("blob_id")))
            if get_input_size_bytes(pending_df) <= broadcast_bytes:
                return blobs_df.join(broadcast(pending_df), "blob_id").dropDuplicates(
                    ["blob_id"]
                )
        counts_df = (
            blobs_df.groupBy("blob_id").count().join(scanned_df, "blob_id", "left")
        )
        seen_ids_df = materialize(
            counts_df.filter("count > 1 OR scanned IS NOT NULL").select("blob_id")
        )
        if get_input_size_bytes(seen_ids_df) > broadcast_bytes:
            return filter_pending(blobs_df)
        new_df, seen_df = (
            blobs_df.join(broadcast(seen_ids_df), "blob_id", how)
            for how in ("left_anti", "left_semi")
        )
        return new_df.withColumn("pending", lit(list(self.rules))).union(
            filter_pending(seen_df)
        )

    def update(self, df: DataFrame) -> None:
        """Scan pending blobs and append the results to the ledger, including blobs with no findings."""
        findings = [
            rule.findings(col("text"), array_contains("pending", version))
            for version, rule in self.rules.items()
        ]
        entries_df = self.unseen(df).select("blob_id", "pending", concat(*findings))
        entries_df.toDF("blob_id", "scanned", "findings").write.mode("append").parquet(
            self.folder.uri
        )

    def scan(self, df: DataFrame, column: str = "secrets") -> DataFrame:
        """Add a column of the secret spans in each row's ``text``, sorted by start offset and then by rule order.

        Only ``text`` is read, so rows may be any version of any path, including duplicates. Null text yields no spans.
        An existing column with the same name is replaced. Findings from inactive rule versions are excluded.
        Long texts are scanned without truncation.
        """
        self.update(df)
        rule_versions = lit(list(self.rules))
        kinds = lit([rule.kind for rule in self.rules.values()])
        active_findings = F.filter(
            "findings", lambda finding: array_contains(rule_versions, finding.rule)
        )
        spans = transform(
            sort_by_key(
                active_findings,
                lambda finding: [
                    finding.start,
                    array_position(rule_versions, finding.rule),
                ],
            ),
            lambda finding: as_span(
                map_from_arrays(rule_versions, kinds)[finding.rule], finding
            ),
        )
        join_key = unique_column_name(df, f"{column}_blob")
        spans_column = unique_column_name(df, f"{column}_found")
        findings_df = materialize_lookup_table(
            self._gathered(self.entries().filter(size("findings") > 0), "findings")
        )
        findings_df = findings_df.select(
            col("blob_id").alias(join_key), spans.alias(spans_column)
        )
        joined_df = df.withColumn(join_key, content_hash("text")).join(
            findings_df, join_key, "left"
        )
        return joined_df.withColumn(column, coalesce(spans_column, array())).drop(
            join_key, spans_column
        )

    def redact(self, df: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each secret with a placeholder such as ``[ASSIGN]``. Rows without secrets are returned unchanged.

        If ``length_column`` is given, that column is updated to the length of the redacted text.
        """
        column = unique_column_name(df, "secrets")
        return redact_rows(self.scan(df, column), column, length_column)
