import pytest

from holdwise import queries
from holdwise.catalog import is_query, register_views, run_sql


def test_views_answer_parameterised_queries(spark, sf_small, tmp_path):
    from holdwise.plans import build
    from holdwise.sources.tables import read_inputs

    inputs = read_inputs(spark, sf_small)
    root = str(tmp_path / "published")
    build.build_derived_tables(spark, inputs.balance, inputs.price, inputs.targets, root, "00000000000000000001")
    names = register_views(spark, sf_small, root)
    assert "rebalance" in names and "balance" in names
    book = queries.rebalance(spark, sf_small).select("book_id").first().book_id
    got = run_sql(spark, "SELECT count(*) AS n FROM rebalance WHERE book_id = :book", {"book": book}).first().n
    assert got == queries.rebalance(spark, sf_small).where(f"book_id = {book}").count()
    counts = {r.table_name: r.n_rows for r in run_sql(spark, "TABLE table_counts").collect()}
    assert counts["rebalance"] == queries.rebalance(spark, sf_small).count()


def test_only_queries_are_accepted(spark):
    assert is_query("SELECT 1") and is_query("with x as (select 1) select * from x")
    assert is_query("SELECT 'drop table' AS label")
    for bad in ("DROP VIEW rebalance", "INSERT INTO t SELECT 1", "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
                "SELECT 1; DROP VIEW rebalance", "SET spark.sql.ansi.enabled=false"):
        assert not is_query(bad)
        with pytest.raises(ValueError):
            run_sql(spark, bad)
