"""Inline literal tables keep every value exactly (made-up values with awkward characters)."""

from cohortspark.operators.literals import literal_table


def test_literal_table_round_trip(spark):
    rows = [
        ("it's", 1, True, 0.5),
        ("back\\slash", -2, False, None),
        ("50% _x_ \"q\"", None, None, 1e-9),
        ("Ödem, crème", 3, True, -7.25),
    ]
    df = literal_table(spark, rows, ["s", "n", "b", "x"], ["string", "bigint", "boolean", "double"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "bigint", "boolean", "double"]
    assert [tuple(r) for r in df.collect()] == rows


def test_empty_literal_table(spark):
    df = literal_table(spark, [], ["a"], ["string"])
    assert df.count() == 0 and df.columns == ["a"]
