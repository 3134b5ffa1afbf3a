"""State of resumable jobs belongs to the files that it was made from."""

from __future__ import annotations


from orderlens import jobs
from orderlens.session import state_dir


def _orders(spark, path, ids, mode):
    rows = [(i, "c", "delivered", "2018-01-05 10:00:00", None, None, "2018-01-09 10:00:00", "2018-02-01 00:00:00") for i in ids]
    names = "order_id customer_id order_status order_purchase_timestamp order_approved_at order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date"
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names.split())).coalesce(1).write.mode(mode).parquet(path)


def test_replaced_export_restarts_the_stream_and_added_files_do_not(spark, scratch):
    path = f"{scratch}/order_headers.parquet"
    count = lambda: [r["Order_Count"] for r in jobs.streaming_daily_orders(spark, scratch).collect()]
    state = lambda: state_dir(spark, scratch, "streaming_daily_orders", ["order_headers.parquet"])
    _orders(spark, path, ["a", "b"], "overwrite")
    assert count() == [2]
    first = state()
    assert count() == [2] and state() == first
    _orders(spark, path, ["c"], "append")
    assert count() == [3] and state() == first
    _orders(spark, path, ["d"], "overwrite")
    assert count() == [1] and state() != first


def test_fixed_inputs_do_not_grow(spark, scratch):
    path = f"{scratch}/t.parquet"
    get = lambda: state_dir(spark, scratch, "job", ["t.parquet"], grows=False)
    spark.range(3).write.parquet(path)
    first = get()
    assert get() == first
    spark.range(2).write.mode("append").parquet(path)
    assert get() != first
