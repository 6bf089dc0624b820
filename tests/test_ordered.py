import random

from pyspark.sql import Window, functions as F

from tidemark.operators.ordered import chunk_window, number_rows, own_rows, with_halo


def _rows(n=300, keys=3, seed=7):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 10_000), n)
    return [(f"K{rnd.randrange(keys)}", fid, float(rnd.randrange(1000))) for fid in ids]


def test_number_rows_matches_row_number(spark):
    rows = _rows()
    # one hot key holding a third of the rows
    rows += [("HOT", 20_000 + i, float(i)) for i in range(150)]
    df = spark.createDataFrame(rows, "k string, id bigint, v double")
    got = number_rows(df, "k", "id", F.floor(F.col("id") / 97))
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert sorted(got.select("k", "id", "rn").collect()) == sorted(want.select("k", "id", "rn").collect())


def test_number_rows_dedupes_copies(spark):
    rows = _rows(100)
    df = spark.createDataFrame(rows + rows[:30], "k string, id bigint, v double")
    got = number_rows(df, "k", "id", F.floor(F.col("id") / 50), dedupe=True)
    assert got.count() == 100
    per_key = {r.k: sorted(x.rn for x in got.filter(F.col("k") == r.k).collect())
               for r in got.select("k").distinct().collect()}
    for k, rns in per_key.items():
        assert rns == list(range(1, len(rns) + 1))


def test_halo_windows_equal_whole_key_windows(spark):
    df = spark.createDataFrame(_rows(400, keys=2), "k string, id bigint, v double")
    numbered = number_rows(df, "k", "id", F.floor(F.col("id") / 500))
    halo = with_halo(numbered, before=5, after=1, chunk_rows=7)
    w = chunk_window("k")
    got = own_rows(halo.withColumn("s", F.sum("v").over(w.rowsBetween(-5, 0)))
                   .withColumn("nx", F.lead("v", 1).over(w)))
    full = Window.partitionBy("k").orderBy("rn")
    want = (numbered.withColumn("s", F.sum("v").over(full.rowsBetween(-5, 0)))
            .withColumn("nx", F.lead("v", 1).over(full)))
    cols = ["k", "id", "rn", "s", "nx"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
