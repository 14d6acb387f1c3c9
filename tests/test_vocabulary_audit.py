from clickyield.plans.requests import serving_vocabulary_audit
from tests.support import add_line_numbers, rows, write_tables


def test_uses_first_loose_match_and_falls_back_for_fields_without_terms(
    spark, tmp_path
):
    os_medium_pairs = [
        ("iOS", "NOW"),
        ("Android TV", "cpc"),
        ("", "unknown"),
        ("Tizen", None),
        ("iOS", ""),
    ]
    sessions = [
        {"session_id": str(session_id), "device_os": device_os, "utm_medium": medium}
        for session_id, (device_os, medium) in enumerate(os_medium_pairs)
    ]
    duplicate = {"session_id": "0", "device_os": "Other"}
    terms = [
        {"term_id": term_id, "list_name": "device_os", "term": term}
        for term_id, term in enumerate(["iOS", "iOS", "ANDROID", "Android TV"])
    ]
    data_dir = write_tables(
        tmp_path,
        web_sessions=add_line_numbers([*sessions, duplicate]),
        business_terms=terms,
    )
    assert rows(serving_vocabulary_audit(spark, data_dir)) == [
        ("device_os", "", 1, False, "iOS", 0, "loose"),
        ("device_os", "Android TV", 1, False, "ANDROID", 2, "loose"),
        ("device_os", "Tizen", 1, False, None, 4, "none"),
        ("device_os", "iOS", 2, False, "iOS", 0, "exact"),
        ("utm_medium", "", 1, True, "unknown", 0, "loose"),
        ("utm_medium", "NOW", 1, True, "unknown", 0, "loose"),
        ("utm_medium", "cpc", 1, True, None, 1, "none"),
        ("utm_medium", "unknown", 1, True, "unknown", 0, "exact"),
    ]
