import os

from tidemark.plans import social
from tidemark.sources.versioned import VersionedTable


def test_stored_upserts_rerun_unchanged(spark, sf001, workdir):
    posts_dir, accounts_dir = os.path.join(workdir, "posts"), os.path.join(workdir, "accounts")
    first = sorted(social.upsert_posts(spark, sf001, table_dir=posts_dir).collect())
    again = sorted(social.upsert_posts(spark, sf001, table_dir=posts_dir).collect())
    assert first == again == sorted(social.upsert_posts(spark, sf001).collect())
    assert VersionedTable(spark, posts_dir).versions() == [0, 1]
    a1 = sorted(social.upsert_accounts(spark, sf001, table_dir=accounts_dir).collect())
    a2 = sorted(social.upsert_accounts(spark, sf001, table_dir=accounts_dir).collect())
    assert a1 == a2


def test_cursor_and_index_outputs(spark, sf001, workdir):
    cursors = os.path.join(workdir, "cursors")
    taken = social.incremental_posts(spark, sf001, cursor_dir=cursors)
    assert taken.count() > 0
    from tidemark.operators import posts as po
    valid = po.valid_posts(po.normalize(spark.read.parquet(os.path.join(sf001, "landed_posts.parquet"))))
    again, _ = po.incremental_posts(valid, spark.read.parquet(cursors))
    assert again.count() == 0
    index = os.path.join(workdir, "index")
    docs = social.search_documents(spark, sf001, index_dir=index)
    assert spark.read.json(index).count() == docs.count()


def test_preview_archive_order_and_total(spark, sf001):
    import json
    import math
    import duckdb
    from tidemark.plans import storage
    out = sorted(storage.preview_archive(spark, sf001).collect(), key=lambda r: r.position)
    path = os.path.join(sf001, "ticker_archive.parquet")
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    want = con.execute(f"""SELECT parent_timestamp, product_id, parent_sequence_num, price FROM '{path}'
                           ORDER BY parent_timestamp, product_id, parent_sequence_num NULLS FIRST, price
                           LIMIT 100""").fetchall()
    assert [r.position for r in out] == list(range(1, len(want) + 1)) and all(r.total == total for r in out)
    for r, w in zip(out, want):
        v = json.loads(r.value)
        assert len(v) == 18
        price = None if w[3] is None or math.isnan(w[3]) else w[3]
        assert (v["parent_timestamp"], v["product_id"], v["parent_sequence_num"], v["price"]) == \
            (w[0], w[1], w[2], price)
