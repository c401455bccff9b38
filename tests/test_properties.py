"""Laws of the valuation: books are independent, and input order and partitioning do not
change any result."""

from pyspark.sql import functions as F

from holdwise import queries
from holdwise.sources.tables import read_inputs
from tests.compare import normalise


def _rows(df):
    return normalise(df.collect())


def test_books_do_not_affect_each_other(spark, sf_small):
    inputs = read_inputs(spark, sf_small)
    full = queries.rebalance_from(inputs.balance, inputs.price, inputs.targets)
    some = inputs.balance.where(F.xxhash64("book_id") % 2 == 0)
    kept = [r.book_id for r in some.select("book_id").distinct().collect()]
    alone = queries.rebalance_from(some, inputs.price, inputs.targets)
    assert _rows(alone) == _rows(full.where(F.col("book_id").isin(kept)))


def test_order_and_partitioning_do_not_matter(spark, sf_small):
    inputs = read_inputs(spark, sf_small)
    shuffled_balance = inputs.balance.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    shuffled_price = inputs.price.repartition(3, F.rand(seed=5))
    a = queries.rebalance_from(inputs.balance, inputs.price, inputs.targets)
    b = queries.rebalance_from(shuffled_balance, shuffled_price, inputs.targets.repartition(2))
    assert _rows(a) == _rows(b)
