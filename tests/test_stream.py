import datetime as dt

from pricevault.operators import vault
from pricevault.plans.layers import LakeLayers
from pricevault.streaming import vault_stream

from test_vault import LAKE


def _rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_stream_equals_arrival_ordered_batch_and_restart_is_idempotent(spark, out_dir):
    # Later paths land first, so arrival order and path order disagree.
    t0 = dt.datetime(2025, 1, 10)
    landed = [(p, t0 + dt.timedelta(hours=len(LAKE) - i), b) for i, (p, b) in enumerate(LAKE)]
    lake = spark.createDataFrame(landed, "path string, landed_at timestamp_ntz, body string")
    landing, root, checkpoint = f"{out_dir}/landing", f"{out_dir}/vault", f"{out_dir}/checkpoint"
    cut = t0 + dt.timedelta(hours=5)
    lake.filter(lake.landed_at <= cut).write.parquet(f"{landing}/arrival=1")
    vault_stream.start(spark, landing, root, checkpoint).awaitTermination()
    lake.filter(lake.landed_at > cut).write.parquet(f"{landing}/arrival=2")
    vault_stream.start(spark, landing, root, checkpoint).awaitTermination()
    before = {r.table_name: r.row_count for r in vault_stream.counts(spark, root).collect()}
    vault_stream.start(spark, landing, root, checkpoint).awaitTermination()
    after = {r.table_name: r.row_count for r in vault_stream.counts(spark, root).collect()}
    assert before == after
    want = LakeLayers(lake, order=vault_stream.ARRIVAL_ORDER).vault
    for name in vault.VAULT_TABLES:
        cols = [c for c in want[name].columns if c != "load_date"]
        assert _rows(spark.read.parquet(f"{root}/vault/{name}"), cols) == _rows(want[name], cols), name
