"""Read raw CSV files of any size into a table of text blocks using Spark's text source.

The text source splits a file across tasks at line breaks, but a line break inside quotes does not
end a record. Each block of lines is therefore scanned twice: once assuming it starts outside a
quoted field, and once assuming it starts inside. The summaries, one small row per block, determine
the actual quote state, the record offset and which leading lines continue an earlier block.
"""

import logging
import posixpath
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyield import filesystem
from clickyield.functions.csv_text import QUOTED_FIELD, RECORD
from clickyield.operators.frames import conform_to_schema, create_literal_df, union_all
from clickyield.scratch import materialize
from clickyield.sources.folders import LISTING_SCHEMA, list_files, read_files

BLOCK_LINES = 5_000
SKIPPED = "passed_over"

_CSV_NAME_PATTERN = r"(?i)\.csv(\.(gz|bz2|zst|deflate))?\z"
_HIDDEN_FILE_PATTERN = r"\A[_.]|\._COPYING_\z"
_MAX_NAMES_IN_WARNING = 20

# Magic bytes of the checksum files that Hadoop writes alongside local files.
_CHECKSUM_MAGIC = "crc\0"

# A quote opens a field only at the start of a line or after a comma.
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|(?<![^,]){QUOTED_FIELD}|(?<=[^,])")*+"'

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvExports:
    """Input path for each kind of export: a file with any name, or a folder of `.csv` files."""

    sessions: str | None = None
    hits: str | None = None


def read_csv_files(
    spark: SparkSession,
    source: str | CsvExports,
    block_lines: int = BLOCK_LINES,
    any_name: bool = False,
) -> DataFrame:
    """Read CSV files as rows of `file_name`, `kind`, `records_before` and `body` for `csv_exports`.

    For a single `source` folder, the kind is inferred from whether the file name contains
    `sessions` or `hits` (case-insensitive). Files may be compressed, but only bzip2 is splittable.
    Files with no clear kind and files Spark treats as hidden (names starting with `_` or `.`) are
    skipped with a warning. Each skipped file gets one row of kind `passed_over`.

    With `any_name`, no file in a `CsvExports` source is skipped. Hidden files are not splittable,
    so each is read in full by a single task, as plain text.
    """
    locations = {None: source} if isinstance(source, str) else asdict(source)
    inputs = [
        _read_location(
            spark, location, kind, block_lines, any_name and kind is not None
        )
        for kind, location in locations.items()
        if location is not None
    ]
    listing = union_all(files for files, _ in inputs)
    _warn_skipped_files(listing)
    blocks = _reassemble_records(union_all(blocks for _, blocks in inputs))
    # Include the listing so that empty files, which produce no blocks, are also represented.
    return blocks.unionByName(listing, allowMissingColumns=True)


def _read_location(
    spark: SparkSession,
    location: str,
    kind: str | None,
    block_lines: int,
    any_name: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return a location's file listing (`file_name`, `kind`) and the blocks of the files read."""
    is_folder = filesystem.is_folder(spark, location)

    def infer_kind(name: Column) -> Column:
        is_sessions, is_hits = (
            F.lower(name).contains(word) for word in ("sessions", "hits")
        )
        kind_from_name = F.when(is_sessions & ~is_hits, "sessions").when(
            is_hits & ~is_sessions, "hits"
        )
        is_csv = name.rlike(_CSV_NAME_PATTERN) | F.lit(any_name or not is_folder)
        should_read = is_csv & ~name.rlike(_HIDDEN_FILE_PATTERN)
        return F.coalesce(
            F.when(should_read, F.lit(kind) if kind else kind_from_name), F.lit(SKIPPED)
        )

    if is_folder:
        names = list_files(spark, location)
    else:
        names = create_literal_df(
            spark, [(location.rpartition("/")[2],)], "file_name string"
        )
    if any_name:
        folder = location if is_folder else posixpath.dirname(location) or "."
        listing = _with_hidden_file_bodies(names, folder).withColumn(
            "kind", F.lit(kind)
        )
    else:
        listing = names.select(
            "file_name", infer_kind(F.col("file_name")).alias("kind")
        )

    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(location, lineSep="\n").filter(infer_kind(name) != SKIPPED)
    numbered_lines = lines.select(
        F.struct("_metadata.file_name").alias("_metadata"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    file_key = F.struct(name.alias("file_name"), infer_kind(name).alias("kind"))
    blocks = _summarize_blocks(numbered_lines, block_lines)
    return listing, blocks.withColumn("file", file_key).drop("_metadata")


def _with_hidden_file_bodies(names: DataFrame, folder: str) -> DataFrame:
    """Return each `file_name`, adding the `body` of hidden files, which the text source skips."""
    is_hidden = F.col("file_name").rlike(_HIDDEN_FILE_PATTERN)
    files = materialize(
        read_files(
            conform_to_schema(names.filter(is_hidden), LISTING_SCHEMA),
            folder,
            suffix="",
        )
    )
    is_checksum = F.coalesce(
        F.col("body").startswith(_CHECKSUM_MAGIC), F.col("file_name").endswith(".crc")
    )
    hidden = files.filter(~is_checksum).select("file_name", "body")
    if unreadable := hidden.filter("body IS NULL").first():
        raise OSError(f"cannot read {unreadable.file_name} in {folder} as UTF-8 text")
    return hidden.unionByName(
        names.filter(~is_hidden).select("file_name"), allowMissingColumns=True
    )


def _warn_skipped_files(listing: DataFrame) -> None:
    skipped = listing.filter(F.col("kind") == SKIPPED)
    if examples := skipped.orderBy("file_name").take(_MAX_NAMES_IN_WARNING):
        names = ", ".join(row.file_name for row in examples)
        _log.warning(
            "%d files are not read as exports, such as: %s", skipped.count(), names
        )


def _reassemble_records(summaries: DataFrame) -> DataFrame:
    blocks = materialize(summaries.withColumn("block", F.monotonically_increasing_id()))
    boundaries = materialize(_resolve_block_boundaries(blocks.drop("lines")))
    lines = blocks.select("block", "lines")

    def join_lines(line_array: Column) -> Column:
        return F.concat(F.array_join(line_array, "\n"), F.lit("\n"))

    fragment = F.struct(
        "position", join_lines(F.slice("lines", 1, F.col("head"))).alias("text")
    )
    continuation = F.array_join(
        F.sort_array(F.collect_list(fragment))["text"], ""
    ).alias("ending")
    continuations = (
        lines.join(boundaries.filter("head > 0"), "block")
        .groupBy("owner")
        .agg(continuation)
    )
    record_blocks = boundaries.filter("records > 0").join(
        continuations.toDF("block", "ending"), "block", "left"
    )

    text = F.concat_ws(
        "", join_lines(F.slice("lines", F.col("head") + 1, F.size("lines"))), "ending"
    )
    is_first = F.col("earlier") == 0
    header = F.regexp_extract(text, RECORD, 0).alias("header")
    headers = lines.join(record_blocks.filter(is_first), "block").select("file", header)
    return lines.join(materialize(record_blocks.join(headers, "file")), "block").select(
        "file.*",
        F.when(~is_first, F.col("earlier") - 1).alias("records_before"),
        F.concat_ws("\n", F.when(~is_first, F.col("header")), text).alias("body"),
    )


def _summarize_blocks(lines: DataFrame, block_lines: int) -> DataFrame:
    """Return each block's `position` and `lines`, with a summary for each initial quote state.

    A summary counts the `records` that start in the block and the leading `head` lines that
    continue an earlier record, and flags whether the block ends `inside` quotes.
    """
    line = F.col("line")
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    line_info = F.struct(
        "line_id",
        "line",
        has_odd_quotes.alias("closes"),
        (has_odd_quotes & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
    )

    def build_state(
        in_quotes: Column, record_count: Column, head_count: Column
    ) -> Column:
        return F.struct(
            in_quotes.alias("inside"),
            record_count.alias("records"),
            head_count.alias("head"),
        )

    def update_state(state: Column, current: Column) -> Column:
        in_quotes = state["inside"]
        record_count = state["records"]
        return build_state(
            F.when(in_quotes, ~current["closes"]).otherwise(current["opens"]),
            record_count + (~in_quotes & ~current["line"].isin("", "\r")).cast("int"),
            state["head"] + (in_quotes & (record_count == 0)).cast("int"),
        )

    def scan_block(in_quotes: bool) -> Column:
        return F.aggregate(
            "described", build_state(F.lit(in_quotes), F.lit(0), F.lit(0)), update_state
        )

    position = F.struct("split", F.expr(f"line_id DIV {block_lines}").alias("part"))
    return (
        lines.groupBy("_metadata", position.alias("position"))
        .agg(F.sort_array(F.collect_list(line_info)).alias("described"))
        .select(
            "_metadata",
            "position",
            F.col("described.line").alias("lines"),
            scan_block(in_quotes=False).alias("from_outside"),
            scan_block(in_quotes=True).alias("from_inside"),
        )
    )


def _resolve_block_boundaries(summaries: DataFrame) -> DataFrame:
    """Resolve each block's actual `records` and `head` counts and its record offset (`earlier`).

    `owner` is the block whose last record the `head` lines continue.
    """
    file_window = Window.partitionBy("file").orderBy("position")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_outside = F.col("from_outside.inside")
    end_if_inside = F.col("from_inside.inside")

    # A block either preserves the quote state, toggles it or resets it to a constant. The state
    # after a block is therefore the last reset value, inverted once for each toggle since then.
    toggle_parity = (
        F.count_if(end_if_outside & ~end_if_inside).over(file_window) % 2 == 1
    )
    reset_state = F.when(
        end_if_outside == end_if_inside, end_if_outside != F.col("flipped")
    )
    last_reset = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_window), F.lit(False)
    )
    starts_in_quotes = last_reset != F.lag("flipped", 1, False).over(file_window)
    summary = F.when(starts_in_quotes, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    owner = F.last(F.when(F.col("records") > 0, F.col("block")), ignorenulls=True).over(
        preceding_window
    )
    record_offset = F.coalesce(F.sum("records").over(preceding_window), F.lit(0))
    return (
        summaries.withColumn("flipped", toggle_parity)
        .select("block", "file", "position", summary.alias("actual"))
        .select("block", "file", "position", "actual.records", "actual.head")
        .withColumns({"owner": owner, "earlier": record_offset})
    )
