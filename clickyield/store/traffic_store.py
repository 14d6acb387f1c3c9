"""Traffic store: `sessions` keyed by session id and `hits` keyed by an auto-incrementing id."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from clickyield import filesystem
from clickyield.functions.dates import month_period
from clickyield.operators.cleaning import profile_columns, get_new_visits
from clickyield.operators.frames import conform_to_schema, union_all
from clickyield.operators.key_conflicts import find_conflicting_keys
from clickyield.operators.ranking import assign_record_ids
from clickyield.schemas import (
    CREATED_AT_FIELD,
    HIT_SCHEMA,
    SESSION_SCHEMA,
    build_schema,
)
from clickyield.scratch import materialize
from clickyield.store.placement import (
    repartition_by_subfolder,
    split_into_passes,
    estimate_passes,
)
from clickyield.store.table_set import Draft, Table, TableSet

SCHEMA_FILE = "schema.sql"
LAYOUT_FILE = "layout.json"

STORED_SCHEMAS = {
    "sessions": build_schema(*SESSION_SCHEMA, CREATED_AT_FIELD),
    "hits": build_schema(StructField("id", LongType()), *HIT_SCHEMA, CREATED_AT_FIELD),
}

# The on-disk schemas also include lineage columns and the partition columns used for pruning.
LINEAGE = build_schema(source_file=StringType(), stamp_supplied=BooleanType())
SESSIONS = Table(
    "sessions",
    build_schema(
        *STORED_SCHEMAS["sessions"],
        *LINEAGE,
        file_id=StringType(),
        visit_period=StringType(),
        source_bucket=IntegerType(),
    ),
    partition_by=("visit_period", "source_bucket"),
    sort_by=("utm_source", "visit_date", "session_id"),
)
HITS = Table(
    "hits",
    build_schema(*STORED_SCHEMAS["hits"], *LINEAGE, session_bucket=IntegerType()),
    partition_by=("session_bucket",),
    sort_by=("session_id", "id"),
)

_LAST_HIT_ID = "last_hit_id"


@dataclass(frozen=True)
class Layout:
    """Hash bucket counts for hits and for each month's sessions. A lookup lists only one bucket."""

    session_buckets: int = 16
    source_buckets: int = 4


class KeyConflictError(ValueError):
    """Raised when a strict append finds duplicate session ids, which are listed in `conflicts`."""

    def __init__(self, conflicts: DataFrame):
        super().__init__(
            f"{conflicts.count()} session ids are stored already or offered twice"
        )
        self.conflicts = conflicts


def _hash_bucket(column: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def _with_partition_columns(df: DataFrame, table: Table, layout: Layout) -> DataFrame:
    if table is HITS:
        bucket = _hash_bucket(F.col("session_id"), layout.session_buckets)
        return df.withColumn("session_bucket", bucket)
    period = month_period(F.col("visit_date"))
    bucket = _hash_bucket(F.col("utm_source"), layout.source_buckets)
    return df.withColumns({"visit_period": period, "source_bucket": bucket})


def _select_output_columns(
    df: DataFrame, table: Table, with_lineage: bool
) -> DataFrame:
    lineage_cols = LINEAGE.fieldNames() if with_lineage else []
    return df.select(*STORED_SCHEMAS[table.name].fieldNames(), *lineage_cols)


class Load:
    """A single atomic load.

    Columns are matched to the table schemas by name. `file_name` is stored as `source_file`, and
    `created_at` defaults to the start time of the load.
    """

    def __init__(self, draft: Draft, layout: Layout):
        self.draft = draft
        self.layout = layout
        self.started_at = datetime.now(UTC)

    def insert_sessions(self, sessions: DataFrame, order: Sequence[str]) -> DataFrame:
        """Insert the first row by `order` for each new session id, and return the stored rows."""
        return self.append_sessions(
            get_new_visits(sessions, order, self.draft.read(SESSIONS))
        )

    def append_sessions_strictly(
        self, sessions: DataFrame, file_order: Sequence[str]
    ) -> None:
        """Append all sessions, or raise `KeyConflictError` if any id would be duplicated."""
        conflicts = materialize(
            find_conflicting_keys(sessions, self.draft.read(SESSIONS), file_order)
        )
        if not conflicts.isEmpty():
            raise KeyConflictError(conflicts)
        self.append_sessions(sessions)

    def append_sessions(
        self, sessions: DataFrame, drawn_from: DataFrame | None = None
    ) -> DataFrame:
        """Append sessions. The caller must ensure that their ids are unique, non-null and new.

        Pass their source table as `drawn_from` to avoid evaluating `sessions` twice.
        """
        if drawn_from is None:
            return self._append(SESSIONS, sessions)
        sessions_df, source_df = (
            _with_partition_columns(df, SESSIONS, self.layout)
            for df in (sessions, drawn_from)
        )
        repartitioned_df = repartition_by_subfolder(
            sessions_df, source_df, SESSIONS.partition_by, "session_id"
        )
        return self._append(SESSIONS, repartitioned_df, in_place=True)

    def append_hits(
        self, hits: DataFrame, file_order: Sequence[str], is_scan: bool = False
    ) -> None:
        """Append all hits, assigning ids after the current maximum by `file_order`, then `record_no`.

        Set `is_scan` if `hits` is a direct table scan. A scan with enough splits is not shuffled.
        """
        last_id = self.draft.marks.get(_LAST_HIT_ID, 0)
        hits_with_ids, self.draft.marks[_LAST_HIT_ID] = assign_record_ids(
            hits, file_order, after=last_id
        )
        if is_scan and (
            num_passes := estimate_passes(hits, file_order, self.layout.session_buckets)
        ):
            self._append(
                HITS, split_into_passes(hits_with_ids, num_passes), in_place=True
            )
        else:
            self._append(HITS, hits_with_ids)

    def _append(self, table: Table, df: DataFrame, in_place: bool = False) -> DataFrame:
        conformed_df = conform_to_schema(
            df.withColumnRenamed("file_name", "source_file"), table.schema
        )
        timestamped_df = conformed_df.withColumns(
            {
                "stamp_supplied": F.col("created_at").isNotNull(),
                "created_at": F.coalesce("created_at", F.lit(self.started_at)),
            }
        )
        return self.draft.append(
            table, _with_partition_columns(timestamped_df, table, self.layout), in_place
        )


class Store:
    """The sessions and hits tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tables = TableSet(spark, location)

    def exists(self) -> bool:
        return filesystem.exists(self.spark, f"{self.location}/{SCHEMA_FILE}")

    def layout(self) -> Layout:
        """Return the layout that the store was created with."""
        layout_path = f"{self.location}/{LAYOUT_FILE}"
        if not filesystem.exists(self.spark, layout_path):
            return Layout()
        return Layout(**json.loads(filesystem.read_text(self.spark, layout_path)))

    def create(self, layout: Layout = Layout()) -> Store:
        """Create the two empty tables and their schema file if the store does not exist."""
        if not self.exists():
            for table in (SESSIONS, HITS):
                filesystem.make_folder(self.spark, f"{self.location}/{table.name}")
            if layout != self.layout():
                layout_json = json.dumps(asdict(layout))
                filesystem.create_text_file(
                    self.spark, f"{self.location}/{LAYOUT_FILE}", layout_json
                )
            filesystem.create_text_file(
                self.spark, f"{self.location}/{SCHEMA_FILE}", self.ddl()
            )
        return self

    @staticmethod
    def ddl() -> str:
        """Return the CREATE TABLE statements for both tables."""
        statements = []
        for name, schema in STORED_SCHEMAS.items():
            columns = ",\n".join(
                f"  {f.name} {f.dataType.simpleString().upper()}" for f in schema
            )
            statements.append(
                f"CREATE TABLE IF NOT EXISTS {name} (\n{columns}\n) USING PARQUET;\n"
            )
        return "\n".join(statements)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load that commits atomically if the block succeeds and rolls back otherwise."""
        with self.create().tables.change() as draft:
            yield Load(draft, self.layout())

    def compact(self, logs: Sequence[Table] = ()) -> None:
        """Compact sessions, hits and the given `logs` into one set of files per table."""
        with self.tables.change() as draft:
            for table in filter(draft.was_written, [*logs, SESSIONS, HITS]):
                draft.compact(table)

    def last_hit_id(self) -> int:
        return self.tables.snapshot().marks.get(_LAST_HIT_ID, 0)

    def contents(self, with_lineage: bool = False) -> dict[str, DataFrame]:
        """Return both tables from the same snapshot, keyed by name."""
        snapshot = self.tables.snapshot()
        return {
            table.name: _select_output_columns(
                snapshot.read(table), table, with_lineage
            )
            for table in (SESSIONS, HITS)
        }

    def sessions(self, with_lineage: bool = False) -> DataFrame:
        return _select_output_columns(
            self.tables.read(SESSIONS), SESSIONS, with_lineage
        )

    def hits(self, with_lineage: bool = False) -> DataFrame:
        return _select_output_columns(self.tables.read(HITS), HITS, with_lineage)

    def hits_of_session(self, session_id: str) -> DataFrame:
        """Return a session's hits, scanning only the candidate files in one partition."""
        bucket = _hash_bucket(F.lit(session_id), self.layout().session_buckets)
        partition_filter = F.col("session_bucket") == bucket
        return self._look_up(
            HITS, partition_filter & (F.col("session_id") == session_id)
        )

    def sessions_on(self, visit_date: date) -> DataFrame:
        """Return the sessions on `visit_date`, scanning only that month's partitions."""
        partition_filter = F.col("visit_period") == month_period(F.lit(visit_date))
        return self._look_up(
            SESSIONS, partition_filter & (F.col("visit_date") == visit_date)
        )

    def sessions_from(self, source: str) -> DataFrame:
        """Return a source's sessions, scanning only candidate files in one partition per month."""
        partition_filter = F.col("source_bucket") == _hash_bucket(
            F.lit(source), self.layout().source_buckets
        )
        return self._look_up(
            SESSIONS, partition_filter & (F.col("utm_source") == source)
        )

    def _look_up(self, table: Table, condition: Column) -> DataFrame:
        return _select_output_columns(
            self.tables.read(table).filter(condition), table, with_lineage=False
        )

    def register_views(self) -> None:
        """Register the current `sessions` and `hits` as temporary views for `spark.sql`."""
        for name, df in self.contents().items():
            df.createOrReplaceTempView(name)

    def audit(self) -> DataFrame:
        """Return the position, type, row count and null count of every stored column."""
        return union_all(
            profile_columns(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in self.contents().items()
        )

    def overview(self, sample_size: int = 3) -> DataFrame:
        """Return each table's row count, column count and a JSON array of arbitrary sample rows."""

        def summarize_table(name: str, df: DataFrame) -> DataFrame:
            return df.limit(sample_size).agg(
                F.lit(name).alias("table_name"),
                F.lit(df.count()).cast("bigint").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                F.to_json(F.collect_list(F.struct("*"))).alias("example_rows"),
            )

        return union_all(
            summarize_table(name, df) for name, df in self.contents().items()
        )
