"""Initial bulk load of CSV exports into the store, with an audit log that counts every record."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from clickyield.operators.frames import union_all
from clickyield.operators.joins import exclude_stored_rows, lookup_join
from clickyield.schemas import RECORD_SCHEMAS, build_schema
from clickyield.scratch import materialize, scratch_scope
from clickyield.session import run_concurrently
from clickyield.sources.csv_exports import (
    FILE_ORDER,
    RECORD_ORDER,
    identify_files,
    read_records,
)
from clickyield.sources.csv_files import SKIPPED
from clickyield.store.table_set import Table
from clickyield.store.traffic_store import Load, Store

EXPORT_LOG = Table(
    "export_log",
    build_schema(
        file_id=StringType(),
        file_name=StringType(),
        kind=StringType(),
        record_count=LongType(),
        rejected_rows=LongType(),
        duplicate_rows=LongType(),
        stored_rows=LongType(),
    ),
)
REJECTED_RECORDS = Table(
    "rejected_records",
    build_schema(
        file_name=StringType(),
        record_no=LongType(),
        column_name=StringType(),
        reason=StringType(),
        raw_record=StringType(),
    ),
)


def load_exports(store: Store, files: DataFrame) -> DataFrame:
    """Load a table of CSV exports and return the `EXPORT_LOG` row of each file.

    Records with unparseable values and sessions without an id are rejected. Valid sessions are
    deduplicated by id, keeping the first by file name and position; all valid hits are stored.
    Files already logged with the same name and content are not reloaded, so reruns are idempotent,
    but new content under an existing name is loaded. The result also lists skipped files.
    """
    listing = materialize(identify_files(files))
    new_files = listing.filter(F.col("kind").isin(*RECORD_SCHEMAS))
    snapshot = store.create().tables.snapshot()
    if snapshot.was_written(EXPORT_LOG):
        new_files = materialize(
            exclude_stored_rows(new_files, snapshot.read(EXPORT_LOG), "file_id")
        )
        join_key = F.concat_ws("/", "kind", "file_name").alias("file")
        files = lookup_join(
            files.select("*", join_key), new_files.select(join_key), "file", "left_semi"
        )
    if not new_files.isEmpty():
        with scratch_scope(), store.load() as load:
            jobs = [partial(_load_kind, load, files, kind) for kind in RECORD_SCHEMAS]
            counts, rejected = zip(*run_concurrently(store.spark, jobs))
            log_entries = new_files.join(
                union_all(counts), ["kind", "file_name"], "left"
            ).fillna(0)
            logs = {REJECTED_RECORDS: union_all(rejected), EXPORT_LOG: log_entries}
            run_concurrently(
                store.spark, [partial(load.draft.append, *log) for log in logs.items()]
            )
    logged_files = store.tables.read(EXPORT_LOG).join(
        listing.select("file_id"), "file_id", "left_semi"
    )
    skipped_files = listing.filter(F.col("kind") == SKIPPED)
    return (
        logged_files.unionByName(skipped_files, allowMissingColumns=True)
        .drop("file_id")
        .fillna(0)
    )


def _load_kind(load: Load, files: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Store the valid records of one kind and return per-file counts and the rejected records."""
    first_error = F.get("faults", 0)
    error_columns = {
        "column_name": first_error["column_name"],
        "reason": first_error["problem"],
        "raw_record": F.when(first_error.isNotNull(), F.col("raw_record")),
    }
    records = materialize(
        read_records(files, kind).withColumns(error_columns).drop("faults")
    )
    valid_records = records.filter("reason IS NULL")
    counts = records.groupBy(F.lit(kind).alias("kind"), "file_name").agg(
        F.count("*").alias("record_count"), F.count("reason").alias("rejected_rows")
    )
    valid_count = F.col("record_count") - F.col("rejected_rows")
    if kind == "sessions":
        inserted_counts = (
            load.insert_sessions(valid_records, RECORD_ORDER)
            .groupBy("source_file")
            .count()
        )
        counts = counts.join(
            inserted_counts.toDF("file_name", "stored_rows"), "file_name", "left"
        ).fillna(0)
    else:
        load.append_hits(valid_records, FILE_ORDER)
        counts = counts.withColumn("stored_rows", valid_count)
    rejected = records.filter("reason IS NOT NULL").select(
        *REJECTED_RECORDS.schema.fieldNames()
    )
    return (
        counts.withColumn("duplicate_rows", valid_count - F.col("stored_rows")),
        rejected,
    )
