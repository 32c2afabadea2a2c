"""Random text survives CSV staging exactly."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableferry.session import new_work_dir
from tableferry.sources.staging import StagingArea

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40),
    st.sampled_from(["", " ", "\\N", "NULL", '"', '""', "\\", "\r", "\n", "\r\n", ",", "0042", " a ", "\t"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=60))
def test_random_text_round_trips(spark, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    area = StagingArea(spark, new_work_dir(spark, "t-prop"))
    area.write_snapshot(df, "text", "csv")
    back = sorted(tuple(r) for r in area.read_snapshot("text").collect())
    assert back == sorted(rows)
