import datetime as dt
from tillstar import jobs
from tillstar.plans.warehouse import Warehouse


def order_rows(start, count):
    # Made-up order rows for the test; index repeats once to keep a source repeat.
    rows = []
    for i in range(start, start + count):
        rows.append((i, f"d{i}", None, None, f"u{i}", "1001", "AB-1", "P1-1", None, 1))
    return rows


def event(ts, uuid):
    return (ts.strftime("%H:%M:%S"), str(ts.month), str(ts.year), str(ts.day), "Morning", uuid)


def test_watermarked_daily_sales_equal_daily_sales_without_late_records(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    streamed = {r.sale_date: (r.lines, r.total_sales) for r in jobs.stream_daily_sales_watermarked(spark, folder).collect() if r.lines}
    daily = {r.sale_date: (r.lines, r.total_sales) for r in jobs.daily_sales(spark, folder).collect()}
    assert streamed == daily
