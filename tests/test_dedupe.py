from tractwise.operators.dedupe import least_row


def test_least_row_exchanges_each_value_once(spark, capsys):
    df = spark.createDataFrame([(1, 5, "b"), (1, None, "a"), (1, 5, "a"), (2, None, None), (None, 3, None)], "k int, a int, b string")
    least = least_row(df, ["k"], ["a", "b"])
    assert {tuple(r) for r in least.collect()} == {(1, 5, "a"), (2, None, None), (None, 3, None)}
    least.explain()
    partial = next(line for line in capsys.readouterr().out.splitlines() if "partial_min" in line)
    assert partial.count("isnull(a#") == 1
