from collections import Counter

from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm.numbering import with_row_index, stored_order
from martwright.session import temporary_settings
from tests.comparison import collect_rows


def test_row_index_is_ordered_and_contiguous_and_spreads_ties_across_partitions(spark):
    df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 500, nullif(id * 7 % 1000, 7)) AS value"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(df, [F.asc_nulls_last("value")], "place")
    indices, values, files = zip(
        *sorted(collect_rows(indexed_df.select("place", "value", F.input_file_name())))
    )
    assert indices == tuple(range(6000))
    assert list(values) == sorted(
        (value for (value,) in collect_rows(df)),
        key=lambda value: (value is None, value),
    )
    assert max(Counter(files).values()) < 1500


def test_row_index_handles_empty_input(spark):
    assert collect_rows(with_row_index(spark.range(0), ["id"], "place")) == []


def test_recovers_write_order_when_files_are_read_out_of_order(spark):
    stored_df = scratch.save(
        spark.range(0, 600, numPartitions=12).selectExpr(
            "id", "sequence(0, id * 10) AS ballast"
        )
    )
    assert collect_rows(stored_df.select("id")) != list(zip(range(600)))
    with_order_df = scratch.save(stored_df.select("id", stored_order().alias("order")))
    assert collect_rows(with_order_df.orderBy("order").select("id")) == list(
        zip(range(600))
    )
