import pytest
from pyspark.sql import functions as F

from clickyield.operators.significance import compare_flags
from tests.support import make_df


@pytest.mark.parametrize(("alpha", "significant"), [(0.05, True), (0.01, False)])
def test_null_flags_are_excluded_from_both_groups(spark, alpha, significant):
    cell_counts = {
        (True, True): 8,
        (True, False): 2,
        (False, True): 2,
        (False, False): 8,
    }
    non_null_rows = [cell for cell, count in cell_counts.items() for _ in range(count)]
    visits_df = make_df(
        spark, "flag boolean, converted boolean", non_null_rows + [(None, True)] * 30
    )
    flags = {"flag": F.col("flag"), "never_known": F.lit(None).cast("boolean")}
    flag_result, all_null_result = (
        compare_flags(visits_df, flags, alpha=alpha).orderBy("flag_name").collect()
    )
    assert flag_result[1:10] == pytest.approx(
        (10, 8, 10, 2, 0.8, 0.2, 5.0, 0.02534732, 0.5)
    )
    assert flag_result.significant is significant
    assert all_null_result[1:] == (0, 0, 0, 0, *[None] * 6)
