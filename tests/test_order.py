"""Running totals, ranks and AUC against plain Python."""
import random

from pyspark.sql import functions as F
from talkwire.operators.order import ranked, running_totals


def test_running_totals_and_ranks_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(f"k{rng.randrange(10**6)}-{i}", rng.choice([None, 0, 3, 7])) for i in range(3000)]
    table = spark.createDataFrame(rows, "key string, n int").repartition(7)
    want, total = {}, 0
    for key, n in sorted(rows):
        want[key] = total
        total += n or 0
    assert {r.key: r.before for r in running_totals(table, ["key"], {"before": "n"}).collect()} == want
    assert [r.key for r in ranked(table, [F.desc("key")]).orderBy("rank").collect()] == sorted(want, reverse=True)
    assert running_totals(table.where("false"), ["key"], {"before": "n"}).count() == 0
