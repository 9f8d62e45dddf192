"""Test the generic operators against brute-force results, using skewed data where one key has a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from martwright import scratch
from martwright.operators import joins, profiling, timelines
from martwright.operators.components import connected_components
from martwright.operators.medians import exact_median
from martwright.operators.profiling import profile_columns, find_frequent_values
from martwright.operators.sizing import estimate_input_bytes, is_small
from martwright.session import create_report_df, temporary_settings
from tests.comparison import assert_rows, collect_rows

TIME_SERIES_SCHEMA = "key string, time timestamp_ntz, value int"


def generate_time_series_rows(seed: int, count: int, num_values: int) -> list[tuple]:
    """Generate skewed rows with half-hourly timestamps before and after the Unix epoch, including many ties."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 20)
    keys = rng.choices(["hot", *"abcdefgh"], [4, *[1] * 8], k=count)
    return [
        (
            key,
            start + timedelta(minutes=30 * rng.randrange(1_200)),
            rng.randrange(num_values),
        )
        for key in keys
    ]


def group_by_key(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN '7' WHEN id % 10 = 1 THEN NULL ELSE string(id % 5000) END AS key"
    return scratch.save(spark.range(30_000).selectExpr(key_expr, "id"))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(4_000).selectExpr(
        "nullif(string(id % 3990), '0') AS key", "id AS found"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how):
    assert Counter(
        collect_rows(joins.skew_join(skewed, lookup, "key", how))
    ) == Counter(collect_rows(skewed.join(lookup, "key", how)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "extra", ["map('id', id)", "struct(array(map('id', id)))", "parse_json(string(id))"]
)
def test_salted_join_supports_unhashable_columns(skewed, lookup, extra):
    df = skewed.withColumn("extra", F.expr(extra))
    salted, plain = (
        Counter(collect_rows(joined_df.withColumn("extra", F.to_json("extra"))))
        for joined_df in (joins.skew_join(df, lookup, "key"), df.join(lookup, "key"))
    )
    assert salted == plain


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("as_exact_copies", [False, True])
def test_salting_distributes_hot_key_across_partitions(
    spark, skewed, lookup, as_exact_copies
):
    if as_exact_copies:
        skewed = skewed.repartition(100, "id").drop("id")

    def max_partition_fraction(joined_df):
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
        assert (
            max_partition_fraction(joins.skew_join(skewed, lookup, "key", "left"))
            < 0.07
        )


@pytest.mark.usefixtures("as_if_large")
def test_null_is_detected_as_hot_key(skewed):
    assert joins.hot_keys(skewed, "key") == (
        skewed.select(joins.key_hash([F.lit("7")])).first()[0],
        None,
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_count_is_not_capped(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert (
            len(joins.hot_keys(spark.range(3000).selectExpr("id % 300 AS key"), "key"))
            == 300
        )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_replicates_only_lookup_rows_with_hot_composite_key(
    spark, monkeypatch
):
    skewed_df = spark.range(900).selectExpr(
        "'all' AS shelf", "int(if(id % 3 = 0, 0, id)) AS block", "id"
    )
    lookup_df = spark.range(900).selectExpr("'all' AS shelf", "id AS block")
    lookups, original_join = [], type(skewed_df).join
    monkeypatch.setattr(
        type(skewed_df),
        "join",
        lambda *args: lookups.append(args[1]) or original_join(*args),
    )
    assert joins.skew_join(skewed_df, lookup_df, ["shelf", "block"]).count() == 900
    assert collect_rows(
        lookups[0].groupBy("block").count().where("count > 1").select("block")
    ) == [(0,)]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [("-1", False), ("100", False), ("1k", False), ("10MB", True)],
)
def test_is_small_uses_broadcast_threshold(spark, skewed, threshold, expected):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert is_small(skewed) == expected


def test_lookup_with_small_inputs_is_salted_when_not_broadcast(spark, skewed, capsys):
    keys_df = scratch.save(spark.range(0, 10, 1, 1).selectExpr("string(id) AS key"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for lookup_df, is_salted in (
            (keys_df, False),
            (keys_df.join(keys_df, "key"), True),
        ):
            joins.skew_join(skewed, lookup_df, "key").explain()
            assert (
                is_small(lookup_df)
                and ("_salt" in capsys.readouterr().out) == is_salted
            )


def test_size_estimate_counts_only_scanned_partitions(spark, warehouse):
    warehouse.batch_table("t").write(spark.range(1), 1)
    assert is_small(warehouse.read("t").where("LOAD_BATCH = 1"))


def test_salted_join_rejects_unsupported_join_types(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(skewed, lookup, "key", "full")


@pytest.mark.parametrize("bucket_width", [0.5, 7, 1_000])
def test_median_is_exact_for_any_bucket_width(spark, bucket_width):
    rows = [
        (key, value - 40) for key, _, value in generate_time_series_rows(1, 300, 100)
    ] + [("one", 5), ("two", -99), ("two", 99)]
    expected = [
        (key, len(group), float(statistics.median(v for (v,) in group)))
        for key, group in group_by_key(rows).items()
    ]
    df = create_report_df(spark, [*rows, (None, 1), (None, 2)], "key string, value int")
    assert_rows(
        exact_median(df, ["key"], "value", bucket_width), [*expected, (None, 2, 1.5)]
    )


def test_previous_row_id_is_found_across_time_buckets(spark):
    rows = [
        (key, time, row_id)
        for row_id, (key, time, _) in enumerate(generate_time_series_rows(2, 500, 1))
    ]
    expected = [
        (key, *row, previous[1])
        for key, group in group_by_key(rows).items()
        for row, previous in zip(group, [(None, None), *group])
    ]
    result_df = timelines.with_previous_row_id(
        create_report_df(spark, rows, TIME_SERIES_SCHEMA),
        "key",
        "time",
        "value",
        "before",
        86_400,
    )
    assert_rows(result_df, expected)


def test_as_of_join_matches_latest_state_with_unbounded_lookback(spark):
    events = generate_time_series_rows(3, 600, 5)
    states = [
        *generate_time_series_rows(3, 600, 9)[:20],
        *generate_time_series_rows(4, 60, 9),
    ]
    states_by_key = group_by_key(states)
    expected = [
        (
            key,
            time,
            value,
            *max(
                (state for state in states_by_key[key] if state[0] <= time),
                default=(None, None),
            ),
        )
        for key, time, value in events
    ]
    states_df = create_report_df(
        spark, states, "key string, since timestamp_ntz, state int"
    )
    joined_df = timelines.as_of_join(
        create_report_df(spark, events, TIME_SERIES_SCHEMA),
        states_df,
        "key",
        "time",
        "since",
    )
    assert_rows(joined_df, expected)


@pytest.mark.parametrize("hot", ["false", "key = 'hot'", "true"])
@pytest.mark.parametrize("slot_seconds", [3_600, 86_400, 10**9])
def test_validity_periods_are_independent_of_time_bucket_size(
    spark, monkeypatch, slot_seconds, hot
):
    monkeypatch.setattr(
        timelines,
        "split_off_hot_keys",
        lambda df, _: (df.where(f"NOT ({hot})"), df.where(hot)),
    )
    points = [
        (*key_time, value)
        for key_time, value in {
            row[:2]: row[2] for row in generate_time_series_rows(5, 500, 2)
        }.items()
    ]
    expected = []
    for key, group in group_by_key(points).items():
        starts = [next(run) for _, run in groupby(group, lambda point: point[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, n + 1, value, start, ends[n])
            for n, (start, value) in enumerate(starts)
        ]
    periods_df = timelines.build_validity_periods(
        create_report_df(spark, points, TIME_SERIES_SCHEMA),
        "key",
        "time",
        "value",
        slot_seconds,
    )
    assert_rows(periods_df, expected)


def test_incremental_span_merge_matches_single_pass_sessionization(spark):
    events = generate_time_series_rows(6, 1_500, 1)
    gap = timedelta(minutes=30)
    expected = []
    for key, time, _ in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([key, time, time, 1])
    batches = [
        create_report_df(spark, batch, TIME_SERIES_SCHEMA)
        for batch in (events[::2], events[1::2])
    ]
    first_df, second_df = (
        timelines.build_event_spans(batch, "key", "time", gap) for batch in batches
    )
    assert_rows(
        timelines.merge_spans(
            timelines.merge_spans(first_df, "key", gap).union(second_df), "key", gap
        ),
        expected,
    )


def test_connected_components_handles_components_larger_than_chunk_size(spark):
    ids = [f"p{i:04}" for i in range(900)]
    random.Random(7).shuffle(ids)
    chain = ids[:500]
    star = ids[500:898]
    pair = ids[898:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), other) for other in star),
        pair,
        pair[::-1],
        ("alone", "alone"),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        components_df = connected_components(
            create_report_df(spark, edges, "a string, b string"), chunk_links=100
        )
    assert_rows(components_df, expected)


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 96 = 1 THEN 'warm' WHEN id % 210 = 2 THEN 'mild' ELSE string(id)"
    df = (
        spark.range(200_000)
        .selectExpr(f"{case_expr} END AS key")
        .union(spark.range(50_000).selectExpr("NULL"))
    )
    approx_counts = {
        row.key_value: row.approx_rows
        for row in find_frequent_values(df, "key").collect()
    }
    assert approx_counts == pytest.approx({"hot": 66_667, "warm": 2_084}, abs=1_000)


def compute_expected_profile(values: list[str | None]) -> tuple:
    non_null_values = [value for value in values if value is not None]
    counts = Counter(non_null_values)
    lengths = list(map(len, non_null_values))
    blank_count = sum(not text.strip(" ") for text in non_null_values)
    top = min(counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))
    return (
        len(values),
        values.count(None),
        blank_count,
        len(counts),
        sum(lengths),
        max(lengths, default=None),
        *top,
    )


@pytest.mark.parametrize("size", ["small", "large", "unknown"])
def test_column_profile_is_exact_for_any_table_size(spark, size):
    rng = random.Random(8)
    columns = {
        "id": [f"k{i}" for i in range(600)],
        "a.`b`": rng.choices(
            ["hot", "Hot", "hot ", "", "  ", "\t", "são 🌧🌧", None], [4, *[1] * 7], k=600
        ),
        "0": ["🌧", "\uffee"] * 300,
        "value": [None] * 600,
    }
    df = create_report_df(
        spark, list(zip(*columns.values())), "a string, b string, c string, d string"
    )
    if size == "unknown":
        df = spark.createDataFrame(df.rdd, df.schema)
    tables = {
        "full": df.toDF(*columns),
        "it's empty": create_report_df(spark, [], "id string"),
    }
    expected = [
        ("full", name, *compute_expected_profile(values))
        for name, values in columns.items()
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1" if size == "large" else "10m",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, settings):
        assert_rows(
            profile_columns(spark, tables),
            [*expected, ("it's empty", "id", *compute_expected_profile([]))],
        )


def test_column_profile_keeps_values_per_task_bounded_as_table_grows(
    spark, as_if_large, monkeypatch
):
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    tables = {
        n: scratch.save(spark.range(0, n, 1, 1).selectExpr("md5(string(id)) AS id"))
        for n in (10_000, 40_000)
    }
    task_bytes = estimate_input_bytes(tables[10_000]) // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(profiling, "_COUNTING_TASK_BYTES", task_bytes)

    def measure_values_per_task(row_count: int) -> float:
        first_stage_id = context.dagScheduler().nextStageId()
        (profile,) = profile_columns(spark, {"ids": tables[row_count]}).collect()
        assert profile.distinct_count == row_count
        context.listenerBus().waitUntilEmpty()
        stages = map(
            tracker.getStageInfo,
            range(first_stage_id, context.dagScheduler().nextStageId()),
        )
        return row_count / max(stage.numTasks for stage in stages if stage)

    assert measure_values_per_task(40_000) < 1.5 * measure_values_per_task(10_000)


@pytest.mark.usefixtures("as_if_large")
def test_split_off_hot_keys_isolates_all_hot_key_rows_including_nulls(skewed):
    regular_df, hot_df = joins.split_off_hot_keys(skewed, "key")
    assert_rows(hot_df, collect_rows(skewed.where("key = '7' OR key IS NULL")))
    assert_rows(regular_df, collect_rows(skewed.where("key != '7'")))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [None, ("hot", 1), (None, 1)])
def test_key_violations_count_nulls_and_duplicates_with_and_without_skew(
    spark, hot_key
):
    values = [("a", None), (None, "a"), ("a", ""), ("A", ""), ("a ", ""), (None, None)]
    rows = [(str(i), 1, "a", "b") for i in range(300)]
    rows += (
        [("copied", 1, None, None)] * 3
        + [("1", None, "a", "b")] * 2
        + [(None, None, None, None)] * 2
    )
    rows += [("conflicting", 1, *value) for value in (*values, values[0])]
    rows += [(*hot_key, *value) for value in values * 20] if hot_key else []
    keyed_rows = [row for row in rows if None not in row[:2]]
    duplicate_key_counts = [
        sum(count > 1 for count in Counter(row[:2] for row in subset).values())
        for subset in (keyed_rows, set(keyed_rows))
    ]
    df = create_report_df(
        spark, rows, "id string, line long, first string, second string"
    )
    expected = (
        len(rows),
        len(rows) - len(set(rows)),
        len(rows) - len(keyed_rows),
        *duplicate_key_counts,
    )
    assert_rows(profiling.count_key_violations(df, ["id", "line"]), [expected])


@pytest.mark.usefixtures("as_if_large")
def test_key_violations_handle_empty_input_key_only_tables_and_float_equality(spark):
    nan = float("nan")
    df = create_report_df(
        spark,
        [("a", 0.0), ("a", -0.0), ("b", nan), ("b", nan)],
        "id string, value double",
    )
    assert_rows(profiling.count_key_violations(df.limit(0), ["id"]), [(0, 0, 0, 0, 0)])
    for input_df in (df, df.select("id")):
        assert_rows(profiling.count_key_violations(input_df, ["id"]), [(4, 2, 0, 2, 0)])
