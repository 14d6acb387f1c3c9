"""Tests that Python workers hold only a few megabytes of files at a time, using synthetic data."""

from clickyield.schemas import INBOX_FILE_SCHEMA
from clickyield.sources import folders

SMALL_BATCH_BYTES = 3_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    original_for_each_file = folders._for_each_file
    original_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > SMALL_BATCH_BYTES and batch.num_rows > 1:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def checked_for_each_file(df, *args):
        return original_for_each_file(
            df.mapInArrow(check_batch_sizes, df.schema), *args
        )

    monkeypatch.setattr(folders, "_for_each_file", checked_for_each_file)
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "concat(id, '.json') AS file_name",
        "repeat('x', if(id = 0, 5000000, 50000)) AS body",
    )
    folders.write_files(files_df, str(tmp_path / "inbox"))
    sizes = sorted(path.stat().st_size for path in (tmp_path / "inbox").iterdir())
    assert sizes == [50_000] * 199 + [5_000_000]
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == original_limit


def test_to_record_batches_limits_arrow_batch_size():
    files = [{"file_name": f"{i}.json", "body": "x" * 50_000} for i in range(200)]
    batches = list(folders._to_record_batches(files, INBOX_FILE_SCHEMA))
    assert max(batch.nbytes for batch in batches) < SMALL_BATCH_BYTES
    assert [
        row for b in batches for row in b.drop_columns("arrived_at").to_pylist()
    ] == files
