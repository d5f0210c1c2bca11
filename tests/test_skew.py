"""The warehouse gives the same tables when the plan takes the large-data
path: no broadcast joins (every key check is a shuffle join) and adaptive
skew-join splitting forced onto a store and product that hold most sales."""

from builders import source_rows, uid

from tillstar.plans.warehouse import Warehouse
from tillstar.sources.tables import RAW_SCHEMAS, read_sources

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


def hot_sources(spark, folder):
    rows = source_rows()
    # Made-up extra sales: one store and one product carry most of the lines.
    extra = [
        (1000 + i, uid(201 + i % 3), None, None, uid(1 + i % 2), "1001", "WEB-1W", "P1-1", None, 1 + i % 5)
        for i in range(600)
    ]
    rows["orders_table"] = rows["orders_table"] + extra
    for name, table in rows.items():
        spark.createDataFrame(table, RAW_SCHEMAS[name]).repartition(4).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def snapshot_rows(warehouse, table):
    return sorted(map(tuple, warehouse.table(table).collect()), key=repr)


def test_same_tables_under_forced_skew_plans(spark, tmp_path):
    folder = hot_sources(spark, str(tmp_path / "sources"))
    plain = Warehouse(spark, str(tmp_path / "plain"))
    plain.publish(read_sources(spark, folder))
    saved = {key: spark.conf.get(key, None) for key in FORCED}
    try:
        for key, value in FORCED.items():
            spark.conf.set(key, value)
        forced = Warehouse(spark, str(tmp_path / "forced"))
        forced.publish(read_sources(spark, folder))
        for table in ("orders_table", "sales_lines", "dim_users", "rejects", "key_report", "table_report"):
            assert snapshot_rows(forced, table) == snapshot_rows(plain, table), table
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert plain.table("orders_table").count() == 606
