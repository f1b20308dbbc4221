"""Compare the DataFrame operators with brute-force implementations on skewed data."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from lakeward.operators import bursts, history, pivot, ranking, relational
from lakeward.operators.changes import has_same_rows, find_new_rows
from lakeward.workspace import create_small_dataframe
from tests.support import assert_rows_equal, at, collect_rows, settings

START = at("2023-03-12")


def make_skewed_events(seed, num_rows, minutes=600):
    """Generate (key, time, id) rows with tied timestamps and about half the rows on one hot key."""
    rng = Random(seed)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    return [
        (
            rng.choice(keys),
            START + timedelta(minutes=5 * rng.randrange(minutes // 5)),
            event_id,
        )
        for event_id in range(num_rows)
    ]


def test_join_dimension_fans_out_on_duplicate_keys_and_never_matches_null(spark):
    fact_df = create_small_dataframe(
        spark, [(1, "a"), (2, None), (3, "z")], "id int, key string"
    )
    labels = [("a", "x"), ("a", "y"), (None, "n")]
    dimension_df = create_small_dataframe(spark, labels, "key string, label string")
    assert_rows_equal(
        relational.join_dimension(fact_df, dimension_df, "key", ["label"]),
        [(1, "a", "x"), (1, "a", "y"), (2, None, None), (3, "z", None)],
    )


def test_get_latest_records_returns_whole_row_including_nulls(spark):
    rows = [
        ("k", 1, 9, "old"),
        ("k", 2, 1, "tied"),
        ("k", 2, 2, None),
        (None, None, 1, "only"),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time int, id int, value string"
    )
    assert_rows_equal(
        relational.get_latest_records(df, ["key"], ["time", "id"]), rows[2:]
    )


def test_ties_break_by_smallest_label_with_nulls_last(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("0", None), ("c", 1)]
    df = create_small_dataframe(spark, rows, "label string, score int")
    top_df = relational.top_k(df, "score", 4, ["label"])
    assert collect_rows(top_df) == [("a", 5), ("b", 5), (None, 5), ("c", 1)]
    assert (
        df.dropna(subset="label").agg(relational.arg_max("label", "score")).first()[0]
        == "a"
    )


def test_tied_rows_get_average_rank(spark):
    rows = [("g", 9), ("g", 7), ("g", 7), ("g", 3), (None, 9), ("h", 1)]
    ranked_df = ranking.with_rank_and_share(
        create_small_dataframe(spark, rows, "g string, n int"), "g", "n", "n"
    )
    ranks = [1.0, 2.5, 2.5, 4.0, None, 1.0]
    assert_rows_equal(
        ranked_df.drop("share"), [(*row, rank) for row, rank in zip(rows, ranks)]
    )


def test_share_is_null_for_null_group_or_zero_total(spark):
    rows = [("g", 1), ("g", 3), ("zero", 2), ("zero", -2), (None, 5)]
    ranked_df = ranking.with_rank_and_share(
        create_small_dataframe(spark, rows, "g string, n int"), "g", "n", "n"
    )
    shares = [25.0, 75.0, None, None, None]
    assert_rows_equal(
        ranked_df.drop("rank"), [(*row, share) for row, share in zip(rows, shares)]
    )


@pytest.mark.parametrize(
    ("max_bytes", "kept"), [(1000, ["a", "a"]), (1, ["a", "a", "b"])]
)
def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark, max_bytes, kept):
    df, keys_df = (
        create_small_dataframe(spark, zip(keys), "key string")
        for keys in ("aab", "aac")
    )
    assert_rows_equal(relational.prefilter_by_keys(df, keys_df, max_bytes), zip(kept))


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = make_skewed_events(1, 500)
    df = create_small_dataframe(spark, rows, "key string, time timestamp_ntz, id int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ranking.with_row_number(df, "key", ["time", "id"], "number")
    expected = [
        (
            *row,
            row[0]
            and sum(other[0] == row[0] and other[1:] <= row[1:] for other in rows),
        )
        for row in rows
    ]
    assert_rows_equal(numbered_df, expected)


@pytest.mark.parametrize("count", [1, 5])
@pytest.mark.parametrize("slice_minutes", [1, 60, 6000])
def test_preceding_values_are_independent_of_time_bucket_width(
    spark, count, slice_minutes
):
    rows = make_skewed_events(2, 400)
    df = create_small_dataframe(spark, rows, "key string, time timestamp_ntz, id int")
    bucket_width = timedelta(minutes=slice_minutes)

    def get_preceding_ids(row):
        earlier = sorted(
            other[1:] for other in rows if other[0] == row[0] and other[1:] < row[1:]
        )
        return [event_id for _, event_id in earlier[-count:]]

    result_df = history.with_preceding(
        df, ["key"], ["time", "id"], "id", count, bucket_width
    )
    assert_rows_equal(result_df, [(*row, get_preceding_ids(row)) for row in rows])


@pytest.mark.parametrize("slice_minutes", [1, 60, 6000])
def test_as_of_join_matches_version_effective_at_event_time(spark, slice_minutes):
    events = make_skewed_events(3, 400)
    versions = make_skewed_events(4, 40)

    def get_version_as_of(key, time):
        earlier = [
            row[1:] for row in versions if key and row[0] == key and row[1] <= time
        ]
        return max(earlier, default=(None, None))

    joined_df = history.as_of_join(
        create_small_dataframe(spark, events, "key string, time timestamp_ntz, id int"),
        create_small_dataframe(
            spark, versions, "key string, since timestamp_ntz, version int"
        ),
        ["key"],
        "time",
        ["since", "version"],
        timedelta(minutes=slice_minutes),
    )
    assert_rows_equal(
        joined_df, [(*event, *get_version_as_of(*event[:2])) for event in events]
    )


def test_bursts_with_late_events_match_single_batch_result(spark):
    events = [row for row in make_skewed_events(5, 300, minutes=2000) if row[0]]
    gap = timedelta(minutes=10)
    expected = []
    for key, time, _ in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))

    def build_spans(rows):
        df = create_small_dataframe(
            spark, rows, "key string, time timestamp_ntz, id int"
        )
        return bursts.build_event_spans(df, "key", "time", gap)

    assert_rows_equal(bursts.merge_spans(build_spans(events), "key", gap), expected)
    initial_df = bursts.merge_spans(build_spans(events[:200]), "key", gap)
    assert_rows_equal(
        bursts.merge_spans(
            initial_df.unionByName(build_spans(events[200:])), "key", gap
        ),
        expected,
    )


CELL_SCHEMA = "month string, heading string, sales int"


def test_pivot_sorts_arbitrary_column_names_and_fills_missing_cells(spark):
    rows = [
        ("02", "b.`c", 1),
        ("01", "", 2),
        ("01", "B", 3),
        ("01", None, 4),
        (None, "lost", 5),
    ]
    pivoted_df = pivot.pivot_fill(
        create_small_dataframe(spark, rows, CELL_SCHEMA), "month", "heading", "sales"
    )
    assert pivoted_df.columns == ["month", "", "B", "b.`c"]
    assert collect_rows(pivoted_df) == [("01", 2, 3, 0), ("02", 0, 0, 1)]
    expected_february = [("02", "", 1, 0), ("02", "B", 2, 0), ("02", "b.`c", 3, 1)]
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        cells_df = pivot.pivot_cells(
            create_small_dataframe(spark, rows, CELL_SCHEMA),
            "month",
            "heading",
            "sales",
        )
        assert_rows_equal(cells_df.filter("month = '02'"), expected_february)


def test_pivot_rejects_duplicate_cells_and_too_many_columns(spark):
    df = create_small_dataframe(
        spark, [("01", "a", 1), ("01", "a", 2), ("01", "b", 3)], CELL_SCHEMA
    )
    with pytest.raises(PySparkException, match="one cell"):
        pivot.pivot_fill(df, "month", "heading", "sales").collect()
    one_column_limit = settings(spark, {"spark.sql.pivotMaxValues": "1"})
    with one_column_limit, pytest.raises(ValueError, match="more"):
        pivot.pivot_fill(df, "month", "heading", "sales")


def test_find_new_rows_compares_content_and_rejects_modified_delivery(spark):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "day int, a string, b string")

    existing = [(1, "x", None), (2, "x", None), (2, "y", None)]
    new = [(1, None, "x"), (2, "x", None), (2, "x", None), (3, None, None)]
    assert_rows_equal(
        find_new_rows(make_df(*new, *existing), make_df(*existing), col("day")), new
    )
    assert_rows_equal(
        find_new_rows(make_df(new[0]), make_df(*existing), col("day")), new[:1]
    )
    assert has_same_rows(make_df(*existing), make_df(*reversed(existing)))
    assert not has_same_rows(make_df(existing[0]), make_df(new[0]))
    with pytest.raises(ValueError, match="other rows"):
        find_new_rows(
            make_df(*existing[:2], (2, "z", None)), make_df(*existing), col("day")
        )
