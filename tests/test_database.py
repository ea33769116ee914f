"""Published shop tables: consistent keys, rejects, and joins by order without moving rows."""

import uuid

import pytest

from tallybook.plans import database
from tests.conftest import sf_dir


def test_published_tables_are_consistent_and_clustered(spark, scratch_dir):
    name = f"shop_{uuid.uuid4().hex[:8]}"
    report = {r["table_name"]: r for r in database.publish_shop_database(spark, sf_dir("odd"), name, f"{scratch_dir}/shop", buckets=4).collect()}
    for child, key, parent, parent_key in database.FOREIGN_KEYS:
        orphans = spark.sql(f"SELECT 1 FROM {name}.{child} c LEFT ANTI JOIN {name}.{parent} p ON c.{key} = p.{parent_key} WHERE c.{key} IS NOT NULL")
        assert orphans.isEmpty(), (child, key)
    failed = {(r["table_name"], *r["failed"]) for r in spark.table(f"{name}.rejected_rows").collect()}
    assert {("order_items", "order_id"), ("order_items", "product_id")} <= failed
    assert report["order_items"]["n_rejected"] == spark.table(f"{name}.rejected_rows").where("table_name = 'order_items'").count() > 0

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{name}.order_items").join(spark.table(f"{name}.shop_orders"), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    with pytest.raises(FileExistsError, match="shop_orders"):
        database.publish_shop_database(spark, sf_dir("odd"), name, f"{scratch_dir}/shop")
