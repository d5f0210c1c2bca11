import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillstar.plans.loads import PRODUCT_COLUMNS, clean_products
from tillstar.sources import files, jdbc, pdf, rest
from tillstar.sources.sinks import read_current


def test_resolve_uri():
    assert files.resolve_uri("s3://bucket/path/products.csv") == ("s3a://bucket/path/products.csv", "csv")
    assert files.resolve_uri("https://bucket.s3.eu-west-1.amazonaws.com/d/date_details.JSON") == (
        "s3a://bucket/d/date_details.JSON",
        "json",
    )
    assert files.resolve_uri("https://bucket.files.example/d/x.csv") == ("s3a://bucket/d/x.csv", "csv")
    assert files.resolve_uri("/data/x.parquet")[1] == "parquet"
    for bad in ("ftp://b/k.csv", "s3://b/k.txt", "s3://b/noextension"):
        with pytest.raises(ValueError):
            files.resolve_uri(bad)


def test_csv_reads_all_text_with_header(spark, scratch_dir):
    path = f"{scratch_dir}/products.csv"
    columns = [c for c in PRODUCT_COLUMNS if c != "weight_in_kg"]
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(columns) + "\n")
        out.write('0,"Lamp, large",£9.99,500g,homeware,0012345678905,2018-10-22,00000000-0000-4000-8000-00000000000a,Still_avaliable,P1-1\n')
        out.write("1,NULL,NULL,NULL,NULL,NULL,NULL,NULL,NULL,NULL\n")
    df = files.read_uri(spark, path, columns)
    rows = df.collect()
    assert rows[0]["EAN"] == "0012345678905" and rows[0]["product_name"] == "Lamp, large"
    assert rows[1]["product_price"] == "NULL"
    cleaned = clean_products(df.withColumn("index", F.col("index").cast("long")))
    assert cleaned.kept.count() == 1


COLUMNS = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]


def test_json_records_and_column_keyed(spark, scratch_dir):
    records = [
        {"timestamp": "22:00:06", "month": "9", "year": "2012", "day": "19", "time_period": "Evening", "date_uuid": "a"},
        {"timestamp": "10:00:00", "month": "2", "year": "2013", "day": "1", "time_period": "Morning", "date_uuid": None},
    ]
    as_records = f"{scratch_dir}/records.json"
    with open(as_records, "w") as out:
        json.dump(records, out)
    keyed = {c: {str(i): r[c] for i, r in enumerate(records)} for c in COLUMNS}
    as_columns = f"{scratch_dir}/columns.json"
    with open(as_columns, "w") as out:
        json.dump(keyed, out)
    a = files.read_uri(spark, as_records, COLUMNS)
    b = files.read_uri(spark, as_columns, COLUMNS)
    assert a.columns == b.columns == COLUMNS
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert b.filter(F.col("date_uuid").isNull()).count() == 1


def test_rest_retries_only_rate_limits(spark):
    replies = {}

    def transport(url, headers):
        store = int(url.rsplit("/", 1)[1])
        seen = replies.setdefault(store, 0)
        replies[store] = seen + 1
        if store == 1:
            return (429, "slow down") if seen < 2 else (200, json.dumps({"store_code": "AB-1"}))
        if store == 2:
            return 429, "slow down"
        if store == 3:
            return 404, "missing"
        return 200, json.dumps({"store_code": f"ST-{store}"})

    waits = []
    rows = rest.fetch_with_retries(1, "http://api/store/1", {}, transport, waits.append)
    assert [r[2] for r in rows] == [429, 429, 200] and waits == [2.0, 4.0]
    waits.clear()
    rows = rest.fetch_with_retries(2, "http://api/store/2", {}, transport, waits.append)
    assert len(rows) == 5 and waits == [2.0, 4.0, 8.0, 16.0, 32.0]
    rows = rest.fetch_with_retries(3, "http://api/store/3", {}, transport, waits.append)
    assert [r[2] for r in rows] == [404]


def test_rest_fetch_job_and_outcomes(spark):
    def transport(url, headers):
        store = int(url.rsplit("/", 1)[1])
        assert headers == {"x-api-key": "made-up-test-key"}
        if store == 2:
            return 429, "slow down"
        if store == 3:
            return 404, "missing"
        return 200, json.dumps({"store_code": f"ST-{store}"})

    ids = rest.ids_to_fetch(spark, 5)
    responses = rest.fetch_responses(
        spark, "http://api/store/", ids, {"x-api-key": "made-up-test-key"}, partitions=2,
        transport=transport, sleep=lambda s: None,
    )
    outcomes = {r.store_number: r for r in rest.fetch_outcomes(responses).collect()}
    assert sorted(outcomes) == [0, 1, 2, 3, 4]
    assert outcomes[2].requests == 5 and outcomes[2].error == "rate_limited"
    assert outcomes[3].error == "not_found" and outcomes[0].error is None and outcomes[0].succeeded
    again = rest.ids_to_fetch(spark, 5, responses)
    assert sorted(r.store_number for r in again.collect()) == [2, 3]


def test_store_fetch_outcomes_on_sources(spark, data_dir):
    from tillstar import jobs

    out = jobs.store_fetch_outcomes(spark, f"{data_dir}/sf0.001")
    rows = out.collect()
    assert len(rows) == len({r.store_number for r in rows})
    for r in rows:
        assert (r.error is None) == bool(r.succeeded)
        if r.error == "rate_limited":
            assert r.last_status == 429


def test_pdf_folder_scan_with_extractor(spark, scratch_dir):
    for name, payload in (("a.pdf", b"two pages"), ("b.pdf", b"one page"), ("notes.txt", b"skip")):
        with open(f"{scratch_dir}/{name}", "wb") as out:
            out.write(payload)

    def extractor(content):
        header = pd.DataFrame({"card_number": ["card_number"], "expiry_date": ["expiry_date"]})
        body = pd.DataFrame({"card_number": ["??4000123"], "expiry_date": ["09/26"], "extra": ["x"]})
        pages = [(1, pd.concat([header, body]))]
        if content == b"two pages":
            pages.append((2, pd.DataFrame({"card_number": ["4000124"]})))
        return pages

    scanned = pdf.pdf_table_scan(spark, scratch_dir, ["card_number", "expiry_date"], extractor)
    rows = scanned.collect()
    assert len(rows) == 5
    assert {r.page for r in rows} == {1, 2}
    assert [r.expiry_date for r in rows if r.page == 2] == [None]


def test_jdbc_scan_in_ranges_and_inventory(spark):
    url = "jdbc:derby:memory:tillstar_tests;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, f"name{i}") for i in range(50)]
    spark.createDataFrame(rows, "IDX long, NAME string").write.mode("overwrite").jdbc(url, "USERS_T", properties=props)
    spark.createDataFrame([(1,)], "V int").write.mode("overwrite").jdbc(url, "OTHER_T", properties=props)
    scanned = jdbc.jdbc_scan(spark, url, "USERS_T", props, partition_column="IDX", partitions=4)
    assert scanned.rdd.getNumPartitions() == 4
    assert sorted(r.IDX for r in scanned.collect()) == list(range(50))
    listed = jdbc.table_names(spark, url, props, "APP", catalog="derby_source")
    assert {"USERS_T", "OTHER_T"} <= set(listed)
    inventory = {r.table_name: r.row_count for r in jdbc.source_inventory(spark, url, props, ["USERS_T", "OTHER_T"]).collect()}
    assert inventory == {"USERS_T": 50, "OTHER_T": 1}


def test_replace_parquet_table_keeps_versions(spark, scratch_dir):
    from tillstar.sources import sinks

    root = f"{scratch_dir}/table"
    first = sinks.replace_parquet_table(spark.createDataFrame([(1,)], "v int"), root)
    second = sinks.replace_parquet_table(spark.createDataFrame([(2,), (3,)], "v int"), root)
    assert sinks.current_version(spark, root) == second
    assert sorted(r.v for r in sinks.read_current(spark, root).collect()) == [2, 3]
    assert [r.v for r in spark.read.parquet(f"{root}/versions/{first}").collect()] == [1]


def test_orders_load_from_database(spark, data_dir):
    from tillstar import jobs

    url = "jdbc:derby:memory:tillstar_orders;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    raw = spark.read.parquet(f"{data_dir}/sf0.001/orders_table.parquet")
    raw.write.mode("overwrite").jdbc(url, "ORDERS_T", properties=props)
    loaded = jobs.load_orders_from_database(spark, url, props, table="ORDERS_T", partitions=3)
    assert loaded.rdd.getNumPartitions() == 3
    expected = jobs.load_orders(spark, f"{data_dir}/sf0.001")
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_extract_jobs(spark, scratch_dir, data_dir):
    from tillstar import jobs

    # Products from a CSV and sale-time records from column-keyed JSON, both
    # written from the sf0.001 tables, give the same loads as the tables.
    folder = f"{data_dir}/sf0.001"
    products = spark.read.parquet(f"{folder}/product_catalog.parquet").toPandas()
    products.to_csv(f"{scratch_dir}/products.csv", index=False)
    from_csv = jobs.load_products_from_uri(spark, f"{scratch_dir}/products.csv")
    expected = jobs.load_products(spark, folder)
    assert from_csv.exceptAll(expected).count() == 0 and expected.exceptAll(from_csv).count() == 0

    events = spark.read.parquet(f"{folder}/date_events.parquet").toPandas()
    events.to_json(f"{scratch_dir}/date_details.json")
    from_json = jobs.load_date_events_from_uri(spark, f"{scratch_dir}/date_details.json")
    expected = jobs.load_date_events(spark, folder)
    assert from_json.exceptAll(expected).count() == 0 and expected.exceptAll(from_json).count() == 0


def test_store_load_from_api_fetches_each_store_once(spark, scratch_dir):
    from tillstar import jobs

    def transport(url, headers):
        store = int(url.rsplit("/", 1)[1])
        body = {"index": store, "address": "1 Road", "longitude": "1.5", "lat": None, "store_code": f"AB-{store}",
                "staff_numbers": "7", "opening_date": "2001-01-02", "store_type": "Local", "latitude": "51.5",
                "country_code": "GB", "continent": "Europe", "locality": "Town"}
        return (200, json.dumps(body)) if store != 2 else (404, "missing")

    raw = f"{scratch_dir}/raw_stores"
    first = jobs.load_store_details_from_api(spark, "http://api/store/", 4, raw, transport=transport, sleep=lambda s: None, partitions=2)
    assert sorted(r.store_number for r in first.collect()) == [0, 1, 3]
    again = jobs.load_store_details_from_api(spark, "http://api/store/", 4, raw, transport=transport, sleep=lambda s: None, partitions=2)
    assert again.count() == 3
    # The rerun asked again only for the store that had failed.
    requests = {r.store_number: r["count"] for r in spark.read.parquet(raw).groupBy("store_number").count().collect()}
    assert requests == {0: 1, 1: 1, 2: 2, 3: 1}


def test_card_load_from_pdfs(spark, scratch_dir):
    from tillstar import jobs

    with open(f"{scratch_dir}/cards.pdf", "wb") as out:
        out.write(b"made-up pdf bytes for the test")

    def extractor(content):
        # Each page repeats its header row; card numbers are made up for the test.
        header = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
        rows = [header, ["??4000123", "09/26", "VISA 16 digit", "2015/11/25"], ["4000124", "13/25", "Maestro", "2015-11-25"]]
        page = pd.DataFrame(rows, columns=header)
        return [(1, page), (2, page.iloc[[0, 2]])]

    cards = jobs.load_card_details_from_pdfs(spark, scratch_dir, extractor)
    assert sorted(r.card_number for r in cards.collect()) == ["4000123", "4000124", "4000124"]


def test_work_dir_setting():
    from tillstar.sources import storage

    class Conf:
        def __init__(self):
            self.values = {}

        def get(self, key, default=None):
            return self.values.get(key, default)

        def set(self, key, value):
            self.values[key] = value

    class Context:
        def __init__(self, master):
            self.master = master
            self.dir = None

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, path):
            self.dir = path

    class Session:
        def __init__(self, master):
            self.conf = Conf()
            self.sparkContext = Context(master)

    cluster = Session("yarn")
    with pytest.raises(RuntimeError):
        storage.shared_work_dir(cluster)
    cluster.conf.set("spark.checkpoint.dir", "hdfs://shared/checkpoints/")
    assert storage.shared_work_dir(cluster) == "hdfs://shared/checkpoints"


def test_json_lines_keep_every_record(spark, scratch_dir):
    path = f"{scratch_dir}/records.json"
    with open(path, "w") as out:
        out.write('{"a": "1"}\n{"a": "2"}\n{"a": "3"}\n')
    assert sorted(r.a for r in files.read_json_any(spark, path, ["a"]).collect()) == ["1", "2", "3"]


def test_a_large_csv_file_is_read_in_splits(spark, scratch_dir):
    path = f"{scratch_dir}/rows.csv"
    with open(path, "w") as out:
        out.write("a,b\n" + "1,2\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = files.read_csv_text(spark, path, ["a", "b"])
        assert rows.rdd.getNumPartitions() > 1 and rows.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_line_breaks_inside_quotes_stay_in_their_record(spark, scratch_dir):
    rows = [("1", 'said "so", twice'), ("2", "first\nsecond, line"), ("03", "plain")]
    for name, own in (("plain file.csv", rows[::2]), ("broken.csv", rows)):
        pd.DataFrame(own, columns=["a", "b"]).to_csv(f"{scratch_dir}/{name}", index=False)
    found = [tuple(r) for r in files.read_csv_text(spark, scratch_dir, ["a", "b"]).collect()]
    assert sorted(found) == sorted(rows + rows[::2])
    whole, broken = files.files_with_broken_lines(spark, scratch_dir)
    assert [len(whole), len(broken)] == [1, 1] and broken[0].endswith("/broken.csv")
    assert files.read_csv_text(spark, f"{scratch_dir}/plain file.csv").columns == ["a", "b"]


@pytest.mark.parametrize(
    ("text", "layout", "count"),
    [
        ('{"a": {"x": 1}, "b": "1"}\n{"a": {"x": 2}, "b": "2"}\n', "lines", 2),
        ('{"a": {"0": "p"}, "b": {"0": "q"}}\n{"a": {"0": "r"}, "b": {"0": "s"}}\n', "lines", 2),
        ('{"a": {"0": "p", "1": "r"}, "b": {"0": "q"}}', "columns", 2),
        ('{\n "a": {"0": "p",\n "1": "r"}, "b": {"0": "q"}}', "columns", 2),
        ('{\n "a": "1",\n "b": "2"}', "document", 1),
        ('[{"a": "1"}, {"a": "2"},\n {"a": "3"}]', "document", 3),
        ("", "document", 0),
    ],
)
def test_json_layouts(spark, scratch_dir, text, layout, count):
    path = f"{scratch_dir}/data.json"
    with open(path, "w") as out:
        out.write(text)
    assert files.json_layout(spark, path, ["a", "b"]) == layout
    assert files.read_json_any(spark, path, ["a", "b"]).count() == count


def test_objects_are_the_same_at_each_address(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/bucket/Deep")
    pd.DataFrame([("001", "x\ny"), ("002", None)], columns=["a", "b"]).to_csv(f"{scratch_dir}/bucket/Deep/T.CSV", index=False)
    addresses = ["s3://shop/Deep/T.CSV", "https://shop.one.example/Deep/T.CSV", "https://shop.two.example/Deep/T.CSV"]
    report = files.ingest_objects(spark, dict.fromkeys(addresses, ["a", "b"]), f"{scratch_dir}/raw", {"shop": f"{scratch_dir}/bucket"})
    assert {tuple(r) for r in report.collect()} == {(a, "shop", "Deep/T.CSV", "csv", 2) for a in addresses}
    assert {tuple(r) for r in read_current(spark, f"{scratch_dir}/raw/shop/Deep/T.CSV").collect()} == {("001", "x\ny"), ("002", None)}
    for bad in ("http://shop.one.example/T.csv", "ftp://shop/T.csv", "https://shop/T.csv", "s3://shop/T.txt", "T.csv"):
        with pytest.raises(ValueError, match="unsupported"):
            files.ingest_objects(spark, {bad: ["a"]}, f"{scratch_dir}/raw")
