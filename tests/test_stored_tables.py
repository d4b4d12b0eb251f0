"""Tables changed in place: switches, runs that stop halfway, archiving, constraints and schema changes."""

from __future__ import annotations

from collections import Counter

import pytest

from keelson.operators.constraints import Check, Key, Reference, load_constrained, not_null
from keelson.operators.schema_changes import Change, rehearse_changes
from keelson.plans import maintenance
from keelson.session import run_folder
from keelson.sources import read_table
from keelson.stored import StoredTables


class Stop(Exception):
    """A run that ends before its next statement."""


@pytest.fixture
def tables(spark):
    root = run_folder(spark, "stored_tables_test")
    stored = StoredTables(spark, f"stored_{root[-8:]}", root)
    yield stored
    stored.forget()


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_a_table_keeps_its_rows_until_the_switch(spark, tables, monkeypatch):
    tables.create(numbers=spark.range(5))
    before = tables.snapshot("numbers")

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patched:
        patched.setattr(tables, "switches", stop)
        with pytest.raises(Stop):
            tables.replace(numbers=tables.read("numbers").where("id > 2"))
    assert tables.read("numbers").count() == 5
    tables.replace(numbers=tables.read("numbers").where("id > 2"))
    assert rows(tables.read("numbers")) == Counter([(3,), (4,)])
    assert before.count() == 5


def test_merge_twice_changes_nothing(spark, sf0001):
    merged = maintenance.merge_order_snapshot(spark, sf0001)
    assert merged.count() == merged.select("order_id").distinct().count()
    assert rows(maintenance.merge_order_snapshot(spark, sf0001)) == rows(merged)


@pytest.mark.parametrize("done", range(6))
def test_archive_that_stops_between_two_switches(spark, sf0001, tables, done):
    orders = read_table(spark, sf0001, "sales_orders").where("snapshot_date = date'2026-07-01'")
    lines = read_table(spark, sf0001, "order_lines")
    maintenance.create_live_tables(tables, orders, lines)
    # A script that ends after the first ``done`` switches.
    all_switches = tables.switches
    tables.switches = lambda *args: all_switches(*args)[:done] or [f"DESCRIBE DATABASE {tables.namespace}"]
    maintenance.run_archive(tables)
    again = StoredTables(spark, tables.namespace, tables.root)
    if not done:
        assert again.read("archived_orders").count() == 0
    later = maintenance.run_archive(again)
    assert (later.count() == 0) == (done > 0)
    for name, given in (("orders", orders), ("lines", lines)):
        archived = again.read(f"archived_{name}").drop("run")
        assert archived.count() > 0
        assert rows(again.read(name).unionByName(archived)) == rows(given)
    assert again.read("archived_lines").join(again.read("archived_orders"), "order_id", "left_anti").count() == 0
    assert maintenance.run_archive(again).count() == 0


def test_constraints_of_the_caller(spark):
    given = [(1, "a", 5), (1, "b", 6), (1, None, 7), (2, "c", None), (3, "d", 1), (None, "e", 9), (4, "zz", 9), (4, "f", 9), (4, "f", 9)]
    table = spark.createDataFrame(given, "id int, name string, size int")
    known = spark.createDataFrame([("a",), ("b",), ("d",), ("e",), ("f",), ("f",)], "name string")
    rules = [not_null("named", "name"), Key("one_id", ("id",)), Check("large", "size > 4"), Reference("known", ("name",), "names")]
    loaded, refused = load_constrained(table, rules, {"names": known})
    assert rows(loaded) == Counter([(1, "a", 5), (4, "f", 9)])
    assert rows(refused.select("id", "name", "constraint_name")) == Counter([
        (1, "b", "one_id"), (1, None, "named"), (2, "c", "known"), (3, "d", "large"), (None, "e", "one_id"), (4, "zz", "known"), (4, "f", "one_id")])


def test_planned_changes_meet_the_data(spark, odd):
    orders, lines = (read_table(spark, odd, name) for name in ("sales_orders", "order_lines"))

    def repeated(df, column):
        return sum(n for (value,), n in rows(df.select(column)).items() if n > 1 or value is None)

    quantities = [r.quantity for r in lines.collect() if r.quantity is not None]
    expected = [
        ("applied", 0), ("blocked", orders.where("customer_id is null").count()), ("blocked", repeated(orders, "order_id")), ("applied", 0),
        ("applied", 0), ("impossible", None), ("blocked", sum(not -128 <= q <= 127 for q in quantities)), ("blocked", repeated(lines, "line_id")),
        ("blocked", lines.where("product_id is not null").count()), ("applied", 0)]
    expected = [("applied", 0) if e == ("blocked", 0) else e for e in expected]
    got = maintenance.rehearse_schema_changes(spark, odd).sort("step").collect()
    assert [(r.status, r.blocking_rows) for r in got] == expected


def test_changes_that_lack_their_columns(spark):
    table = {"t": spark.createDataFrame([(1, "x"), (1, None)], "a int, b string")}
    tried = [Change("t", "add", "a", type="int"), Change("t", "rename", "a", to="b"), Change("t", "rename", "b", to="c"), Change("t", "retype", "b", type="int"),
             Change("t", "primary_key", "a, c"), Change("t", "unique", "a, c"), Change("t", "unique", "a")]
    left, outcomes = rehearse_changes(table, tried)
    assert [o[2:] for o in outcomes] == [("impossible", None), ("impossible", None), ("applied", 0), ("impossible", None), ("blocked", 1), ("applied", 0), ("blocked", 2)]
    assert left["t"].columns == ["a", "c"]
    with pytest.raises(ValueError, match="unknown kind"):
        rehearse_changes(table, [Change("t", "shuffle", "a")])


def test_changed_tables_stay_in_a_chosen_namespace(spark, sf0001):
    name = "rehearsal_of_a_release"
    maintenance.rehearse_schema_changes(spark, sf0001, [Change("orders", "drop", "currency")], name)
    spark.sql(f"USE {name}")
    try:
        assert "currency" not in spark.table("orders").columns
        assert {r.tableName for r in spark.sql("SHOW TABLES").where("not isTemporary").collect()} == {"orders", "lines"}
    finally:
        spark.sql("USE default")
        StoredTables(spark, name, run_folder(spark, "unused")).forget()
