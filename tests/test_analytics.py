"""Analytics: bounds against exact answers, brute-force checks, held-out quality."""

import collections
import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from helpers import D, d
from platewise import schemas as S
from platewise.operators.keys import dense_index


def _pub(spark, baskets):
    """Published rows for made-up baskets: {order_id: [item ids]}."""
    rows = []
    for o, items in baskets.items():
        for i, m in enumerate(items):
            rows.append((f"{o}-{i}", o, d("2026-01-01"), "DELIVERED", "C" + o, "n", "R1", "r",
                         m, "name" + m, "X", 1, D("1.00"), D("0.00"), D("1.00"), D("1.00")))
    return spark.createDataFrame(rows, S.PUB_ORDER_ITEM)


def test_dense_index_is_consecutive(spark):
    df = spark.range(0, 1000, numPartitions=6).select(F.col("id").cast("string").alias("k"))
    got = sorted(r.i for r in dense_index(df, "i").collect())
    assert got == list(range(1000))


def _factors(spark, name, values, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], f"{name} int, {values} array<float>")
