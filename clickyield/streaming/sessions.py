"""The first row of every session id in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickyield.operators.cleaning import get_new_visits
from clickyield.schemas import SESSION_EXPORT_SCHEMA
from clickyield.store.table_set import Draft, Table
from clickyield.streaming.runner import start_exactly_once_sink

DEDUPLICATED_SESSIONS = Table("sessions", SESSION_EXPORT_SCHEMA)
SESSIONS_WITHOUT_ID = Table("sessions_without_id", SESSION_EXPORT_SCHEMA)


def deduplicate_session_stream(
    sessions: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Append each id's first row to `FIRST_SESSIONS`; rows must arrive in `line_no` order.

    The table is the memory of which ids have been seen. Streaming deduplication would keep a
    second copy of every id, and would keep any row of a batch rather than the first.
    """

    def apply(draft: Draft, batch: DataFrame) -> None:
        draft.append(SESSIONS_WITHOUT_ID, batch.filter("session_id IS NULL"))
        draft.append(
            DEDUPLICATED_SESSIONS,
            get_new_visits(batch, ["line_no"], draft.read(DEDUPLICATED_SESSIONS)),
        )

    return start_exactly_once_sink(sessions, location, apply, every, stateful=False)
