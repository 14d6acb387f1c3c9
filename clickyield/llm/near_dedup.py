"""Near-duplicate detection using SimHash fingerprints, covering LSH and connected components.

Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no more
than a single document. Only fingerprints are shuffled until the final filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.corpus import document_key, keyed_rows
from clickyield.llm.covering_lsh import find_hamming_edges
from clickyield.llm.simhash import simhash
from clickyield.operators.components import connected_components
from clickyield.operators.joins import salted_join
from clickyield.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_NULL_ID_SENTINEL = 2**63 - 1


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, a bigint `fingerprint` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null texts and texts without
    words have fingerprint 0, so they form one group. Rows are grouped by text only, even if their
    ids are duplicated or null; a group with only null ids has a null `component_id`. Other columns
    are ignored.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    return components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last and ties broken by a hash of the
    text. Among rows with the same id and text, the choice is arbitrary.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    components = _assign_components(documents, shingle_words, max_distance)
    keys_to_keep = (
        components.groupBy("root")
        .agg(F.min(sort_key)["key"].alias("key"))
        .select("key")
    )
    unique_rows = keyed_rows(documents).groupBy("key").agg(F.first("row").alias("row"))
    return unique_rows.join(keys_to_keep, "key").select("row.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `component_id` and component `root` fingerprint."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(document_key(), fingerprint))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    labelled_nodes = nodes.select(
        "fingerprint", F.coalesce("first_id", F.lit(_NULL_ID_SENTINEL)).alias("label")
    )
    components = connected_components(find_hamming_edges(labelled_nodes, max_distance))
    component_lookup = nodes.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.least("first_id", F.nullif("label", F.lit(_NULL_ID_SENTINEL))).alias(
            "component_id"
        ),
    )
    return salted_join(fingerprints, component_lookup, "fingerprint")
