"""Exact global numbering over many partitions, with one hot key holding a third of the rows."""

from pyspark.sql import functions as F

from ticketbook.operators.numbering import number_rows


def test_number_rows_matches_a_plain_sort(spark):
    n = 3000
    # Key 7 holds a third of all rows; ties are broken by the unique id.
    rows = [(i, 7 if i % 3 == 0 else i % 50, f"t{i % 11}") for i in range(n)]
    df = spark.createDataFrame(rows, "id int, k int, t string").repartition(13)
    numbered = number_rows(df, [F.col("k"), F.col("t"), F.col("id")]).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    by_position = sorted(numbered, key=lambda r: r.position)
    assert [r.position for r in by_position] == list(range(1, n + 1))
    assert [r.id for r in by_position] == [r[0] for r in expected]


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "id int")
    assert number_rows(df, [F.col("id")]).count() == 0


def test_broadcast_only_below_the_bound(spark):
    from ticketbook.operators.numbering import broadcast_if_small
    small = spark.range(10)
    big = spark.range(100)
    joined_small = spark.range(1000).join(broadcast_if_small(small, 50), "id")
    joined_big = spark.range(1000).join(broadcast_if_small(big, 50), "id")
    assert "ResolvedHint (strategy=broadcast)" in joined_small._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in joined_big._jdf.queryExecution().analyzed().toString()
    assert joined_small.count() == 10 and joined_big.count() == 100
