"""Detect when an incrementally uploaded raw snapshot is complete, and only then normalise it.

File length is not known in advance, so a file is considered complete after an inactivity gap. Each open file is a
session window in the streaming state: a new line only extends the session, which closes once the watermark (advanced by
arrivals from any file) passes its end. A later line reopens the file, and its next completion creates a new version.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lead,
    row_number,
    session_window,
    unix_micros,
    zeroifnull,
)

from betaloom.operators import audit, raw_snapshots
from betaloom.runtime import (
    collect_distinct_values,
    materialize,
    run_concurrently,
    session_setting,
    create_local_df,
    get_shuffle_partition_count,
)
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import RAW, FileDrop
from betaloom.sources.tables import LINES_SCHEMA
from betaloom.streaming.batches import ArrivalLog, drain

ARRIVALS_SCHEMA = f"{LINES_SCHEMA}, arrived_at timestamp"

# An upload is one version of a file: its lines up to last_arrival, as of last_batch.
_COMPLETIONS_SCHEMA = (
    "upload bigint, file_id bigint, file_name string, version int, last_arrival timestamp, last_batch bigint, "
    "status string, reason string, row_count bigint"
)
_UPLOAD_LINES_SCHEMA = (
    "line_id bigint, leading_text string, betas array<double>, upload bigint"
)

# Pre-aggregates a file's lines into sessions within each partition, before the shuffle to the state store.
_LOCAL_MERGE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class UploadTracker:
    """Tracks every version of the known raw snapshot files, auditing and normalising each version once.

    A version's lines are written before its completion record, which acts as the commit marker. Replaying a batch
    after an interruption therefore neither loses nor duplicates rows.
    """

    def __init__(
        self,
        drop: FileDrop,
        warehouse: Warehouse,
        gap: timedelta = timedelta(minutes=30),
    ):
        self.spark = warehouse.spark
        self.files = drop.csv_files(RAW)
        self.quiet = gap // timedelta(microseconds=1)
        self.state = warehouse.stream_state("uploads")
        self.arrivals = ArrivalLog(self.state / "arrivals", "file_id", ARRIVALS_SCHEMA)
        self.completions = warehouse.table("upload_completions")
        self.lines = warehouse.table("upload_lines", "upload")
        run_concurrently(
            self.spark,
            lambda: self.completions.prepare(
                lambda: create_local_df(self.spark, [], _COMPLETIONS_SCHEMA)
            ),
            lambda: self.lines.prepare(
                lambda: create_local_df(self.spark, [], _UPLOAD_LINES_SCHEMA)
            ),
        )

    def follow(self, lines: DataFrame) -> None:
        """Process all lines received since the last call, in ``arrived_at`` order.

        Rows that match no known file only advance the watermark, so an idle producer can send them as heartbeats.
        """
        # Spark merges adjacent sessions, so subtract a microsecond to make a pause of exactly the gap end a session.
        session = session_window("arrived_at", f"{self.quiet - 1} microseconds")
        sessions = lines.withWatermark("arrived_at", "0 seconds").groupBy(
            "file_id", session
        )
        closed_sessions = sessions.agg(F.max("arrived_at").alias("quiet_since")).select(
            "file_id", "quiet_since"
        )
        with session_setting(self.spark, _LOCAL_MERGE_SETTING, "true"):
            drain(
                lines.unionByName(closed_sessions, allowMissingColumns=True),
                self.state / "checkpoint",
                self._apply,
            )

    def close(self) -> None:
        """Complete any files that are still open after the stream has ended."""
        file_ids = [int(key) for key in self.arrivals.keys()]
        log_df = self.arrivals.read(file_ids)
        self._complete(
            log_df.groupBy("file_id").agg(F.max("arrived_at").alias("quiet_since")),
            file_ids,
        )

    def versions(self) -> DataFrame:
        """Return one row per version and non-blank line. ``status`` is "passed" or the normalisation outcome."""
        joined_df = self.lines.read().join(self.completions.read(), "upload")
        return joined_df.select("file_name", "version", "line_id", "status", "betas")

    def current(self) -> DataFrame:
        """Return the normalised lines of each file's latest version; none if normalisation was unneeded or failed."""
        versions = self.completions.read().withColumn(
            "last", F.max("version").over(Window.partitionBy("file_id"))
        )
        latest = versions.filter("version = last AND status = 'done'").select(
            "upload", "file_name", "version"
        )
        return (
            self.lines.read(collect_distinct_values(latest, "upload"))
            .join(latest, "upload")
            .drop("upload")
        )

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(events).join(self.files, "file_id", "left_semi")
        self.arrivals.append(
            events.filter("quiet_since IS NULL").drop("quiet_since"), batch_id
        )
        idle_files = (
            events.filter("quiet_since IS NOT NULL")
            .groupBy("file_id")
            .agg(F.max("quiet_since").alias("quiet_since"))
        )
        self._complete(idle_files, collect_distinct_values(idle_files, "file_id"))

    def _complete(self, idle_files: DataFrame, file_ids: list[int]) -> None:
        if not file_ids:
            return
        self.completions.complete_change()
        log_df = self.arrivals.read(file_ids)
        existing = self.completions.read()
        uploads = materialize(
            self._new_uploads(log_df.join(idle_files, "file_id"), existing).join(
                self.files, "file_id"
            )
        )
        if uploads.isEmpty():
            return
        received = log_df.join(uploads, "file_id").filter("arrived_at <= last_arrival")
        lines = received.selectExpr("line_id", "upload AS file_id", "line_text")
        lines = lines.repartition(get_shuffle_partition_count(self.spark), "line_id")
        drop = FileDrop(uploads.withColumn("file_id", col("upload")), lines)

        audited = audit.audit_and_keep_tallies(drop)
        normalized = materialize(
            raw_snapshots.normalize_lines(
                drop, raw_snapshots.select_files_to_normalize(audited)
            )
        )
        outcomes = raw_snapshots.build_file_outcomes(
            audited.verdicts, normalized
        ).selectExpr("file_id", "status AS outcome")
        statuses = audited.verdicts.join(outcomes, "file_id", "left")
        statuses = materialize(
            statuses.selectExpr(
                "file_id", "nvl(outcome, status) AS status", "reason", "row_count"
            )
        )

        unnormalized_lines = drop.lines_of(statuses.filter("status != 'done'")).select(
            "file_id", "line_id"
        )
        output_df = normalized.join(
            statuses.filter("status = 'done'"), "file_id", "left_semi"
        )
        output_df = output_df.unionByName(unnormalized_lines, allowMissingColumns=True)
        self.lines.replace_partitions(output_df.withColumnRenamed("file_id", "upload"))
        new_completions = uploads.join(
            statuses.withColumnRenamed("file_id", "upload"), "upload"
        )
        self.completions.replace(
            existing.unionByName(new_completions.select(*existing.columns))
        )

    def _new_uploads(self, log_df: DataFrame, completions: DataFrame) -> DataFrame:
        """Sessionise the lines not covered by their file's latest completion, and return a new version per session."""
        latest_completions = completions.groupBy("file_id").agg(
            *(
                F.max(name).alias(f"earlier_{name}")
                for name in ("version", "last_arrival", "last_batch")
            )
        )
        is_new = "earlier_version IS NULL OR arrived_at > earlier_last_arrival OR batch > earlier_last_batch"
        # Lines in one time bucket are less than a gap apart, so sessions can be derived from buckets instead of lines.
        time_bucket = floor(unix_micros("arrived_at") / self.quiet)
        file_window = Window.partitionBy("file_id").orderBy("first")
        gap_micros = unix_micros(lead("first").over(file_window)) - unix_micros("last")
        return (
            log_df.filter("arrived_at <= quiet_since")
            .join(latest_completions, "file_id", "left")
            .filter(is_new)
            .groupBy(*latest_completions.columns, time_bucket)
            .agg(
                F.min("arrived_at").alias("first"),
                F.max("arrived_at").alias("last"),
                F.max("batch").alias("batch"),
            )
            .withColumns(
                {"pause": gap_micros, "last_batch": F.max("batch").over(file_window)}
            )
            .filter(f"pause IS NULL OR pause >= {self.quiet}")
            .withColumn(
                "version",
                zeroifnull("earlier_version") + row_number().over(file_window),
            )
            .selectExpr(
                "xxhash64(file_id, version) AS upload",
                "file_id",
                "version",
                "greatest(last, earlier_last_arrival) AS last_arrival",
                "greatest(last_batch, earlier_last_batch) AS last_batch",
            )
        )
