"""Block-split ordered scans equal plain windows over whole keys."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from houndstar.operators.sequence import with_last_marked, with_position, with_previous

# Made-up rows: key, time (which also fixes the block), a tie-breaking id, a value and an optional mark.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(0, 5),
              st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1], r[2]))


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 15))
def test_block_split_scans_equal_plain_windows(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, t int, i int, v string, m int").withColumn(
        "blk", F.floor(F.col("t") / F.lit(width)))
    order = ["t", "i"]
    whole = Window.partitionBy("k").orderBy(*order)
    want = df.select(
        "k", "t", "i",
        F.lag("v").over(whole).alias("prev_v"),
        F.row_number().over(whole).cast("bigint").alias("position"),
        F.last("m", ignorenulls=True).over(whole.rowsBetween(Window.unboundedPreceding, 0)).alias("mark"))
    got = with_previous(df, ["k"], order, "blk", ["v"])
    got = with_position(got, ["k"], order, "blk")
    got = with_last_marked(got, ["k"], order, "blk", F.col("m"), "mark")
    cols = ["k", "t", "i", "prev_v", "position", "mark"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
