import pytest

from clickyield.jobs.labelling import RecordCounts, label_csv_exports
from tests.support import TARGET_ACTION, rows

HITS_CSV = f"""event_action,session_id,hit_page_path
{TARGET_ACTION},a,site/
view,b,site/cars/x
view,b,site/cars/x
{TARGET_ACTION},,site/cars/x
{TARGET_ACTION},stranger,site/
"""


@pytest.mark.parametrize("hits_name", ["sessions.txt", "_events"])
def test_reads_input_paths_regardless_of_file_names(spark, tmp_path, hits_name):
    sessions_dir = tmp_path / "visits"
    sessions_dir.mkdir()
    (sessions_dir / "hits.csv").write_text(
        "session_id,visit_number\na,5\nb,second\nb,3\nNA,1\n"
    )
    (sessions_dir / "_early").write_text("visit_number,session_id\n1,a\n")
    (sessions_dir / "more.txt").write_text("session_id\nc\n")
    (sessions_dir / "_SUCCESS").touch()
    (tmp_path / hits_name).write_text(HITS_CSV)

    result = label_csv_exports(
        spark, str(sessions_dir), str(tmp_path / hits_name), str(tmp_path / "out")
    )
    output_columns = ("source_file", "total_events", "converted", "viewed_car")
    assert rows(result.visits, "session_id", "visit_number", *output_columns) == [
        ("a", 1, "_early", 1, True, False),
        ("b", None, "hits.csv", 2, False, True),
        ("c", None, "more.txt", 0, False, False),
    ]
    assert result.counts == RecordCounts(
        session_records=6,
        hit_records=5,
        sessions_without_id=1,
        repeated_sessions=2,
        visits=3,
    )


def test_missing_input_path_raises_without_writing_output(spark, tmp_path):
    sessions_path = tmp_path / "visits.csv"
    output_dir = tmp_path / "out"
    sessions_path.write_text("session_id\na\n")
    with pytest.raises(FileNotFoundError, match="absent"):
        label_csv_exports(
            spark, str(sessions_path), str(tmp_path / "absent"), str(output_dir)
        )
    assert not output_dir.exists()
