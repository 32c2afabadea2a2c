"""Key-by-key and whole-row comparisons, against plain Python."""

from tableferry.operators.compare import changed_rows, diff_by_key

SCHEMA = "k string, a bigint, b string"
LEFT = [("same", 1, "x"), ("nulls", None, None), ("diff_a", 1, "x"), ("diff_both", 1, None), ("only_left", 5, "y"), ("Case", 1, "x")]
RIGHT = [("same", 1, "x"), ("nulls", None, None), ("diff_a", 2, "x"), ("diff_both", None, "z"), ("only_right", 6, "q"), ("case", 1, "x")]


def brute(left, right):
    l, r = {x[0]: x[1:] for x in left}, {x[0]: x[1:] for x in right}
    out = {}
    for k in l.keys() | r.keys():
        if k not in r:
            out[k] = ("missing", [])
        elif k not in l:
            out[k] = ("extra", [])
        else:
            d = sorted(c for c, x, y in zip(("a", "b"), l[k], r[k]) if x != y)
            if d:
                out[k] = ("different", d)
    return out


def test_diff_by_key(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    got = {r.k: (r.status, list(r.differing)) for r in diff_by_key(left, right, ["k"], ["a", "b"]).collect()}
    assert got == brute(LEFT, RIGHT)


def test_changed_rows(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    got = sorted(tuple(r) for r in changed_rows(left, right, ["k"], ["a", "b"]).collect())
    keys = {k for k, (status, _) in brute(LEFT, RIGHT).items() if status != "extra"}
    assert got == sorted(x for x in LEFT if x[0] in keys)
