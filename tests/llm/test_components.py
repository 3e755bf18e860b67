from plinth.llm import components


def test_few_rows_are_taken_for_those_of_a_table(spark, monkeypatch):
    """Columns named like those of the marks, null keys and keys of other types make no difference."""
    rows = spark.range(20_000).selectExpr("CAST(nullif(id, 7) AS INT) AS a", "id % 3 AS b", "'text' AS word", "0 AS bits", "1 AS place")
    table = spark.range(0, 20_000, 50).selectExpr("id AS a", "id % 3 AS b")
    for marks, most in ((2**24, 410), (2**6, 20_000)):
        monkeypatch.setattr(components, "MARKS", marks)
        likely = components.likely_in(rows, table, ["a", "b"])
        found = {r.a for r in likely.collect()}
        assert likely.columns == rows.columns and found >= set(range(0, 20_000, 50)) and len(found) <= most
        others = {r.a for r in components.likely_in(rows, table, ["a", "b"], "left_anti").collect()}
        assert not found & others and found | others == {None, *range(20_000)} - {7}
