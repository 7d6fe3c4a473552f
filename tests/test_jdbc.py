"""The export read over JDBC equals the export of the same rows given as DataFrames.

An embedded in-memory Derby database stands in for the server: it runs inside
the test's own JVM and opens no port.
"""

from __future__ import annotations

import uuid
from collections import Counter

from catalog_rows import shop
from metalog.operators import objects as obj
from metalog.plans import export, live
from metalog.sources.jdbc import balanced_ranges, jdbc_query_scan, read_information_schema

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_export_over_jdbc_equals_dataframe_export(spark):
    ext = shop(spark)
    url = f"jdbc:derby:memory:catalog{uuid.uuid4().hex[:8]};create=true"
    tables = {
        "schemata": ext.schemata.select("schema_name"),
        "tables": ext.tables.select("table_schema", "table_name", "table_type"),
        "columns": ext.columns.select(
            "table_schema", "table_name", "column_name", "ordinal_position", "data_type", "is_nullable"
        ),
    }
    for view, df in tables.items():
        # Derby binds a NULL string as CLOB, which a VARCHAR column refuses, so only
        # columns without NULLs are declared VARCHAR (the others stay CLOB).
        nullable = {c for c in df.columns if df.where(df[c].isNull()).limit(1).count()}
        varchar = ", ".join(
            f"{c} VARCHAR(200)" for c, t in df.dtypes if t == "string" and c not in nullable
        )
        (
            df.write.format("jdbc").option("url", url).option("driver", DRIVER)
            .option("dbtable", f"information_schema.{view}")
            .option("createTableColumnTypes", varchar)
            .mode("overwrite").save()
        )
    remote = read_information_schema(spark, url, 7, ext.sources, driver=DRIVER)
    want = Counter(r.item for r in obj.export_rows(ext).select("item").collect())
    got = Counter(r.item for r in obj.export_rows(remote).select("item").collect())
    assert got == want

    parts = jdbc_query_scan(
        spark, url, dbtable="information_schema.tables", driver=DRIVER,
        predicates=["\"table_type\" = 'VIEW'", "\"table_type\" <> 'VIEW'"],
    )
    assert parts.rdd.getNumPartitions() == 2 and parts.count() == 7
    views = jdbc_query_scan(
        spark, url, driver=DRIVER,
        query="SELECT \"table_name\" FROM information_schema.tables WHERE \"table_type\" = 'VIEW'",
    )
    assert [r[0] for r in views.collect()] == ["open_orders"]

    # One call exports the live database as its landed extract would be, with several readers.
    source = ext.sources.first()
    whole = live.database_export(
        spark, url, source.host, source.database, source.target_project, source.target_location, source.entry_group, port=source.port, driver=DRIVER, readers=3
    )
    assert Counter(r.item for r in whole.collect()) == want == Counter(r.item for r in export.catalog_export(spark, ext).collect())


def test_ranges_share_rows_out_and_read_each_once(spark):
    url = f"jdbc:derby:memory:ranges{uuid.uuid4().hex[:8]};create=true"
    numbers = [1] * 500 + list(range(2, 302)) + [9_000_000] * 100 + [-5, None, None]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(numbers)], "id int, k int")
    rows.write.format("jdbc").option("url", url).option("driver", DRIVER).option("dbtable", "numbers").save()
    ranges = balanced_ranges(spark, url, "numbers", '"k"', 4, driver=DRIVER)
    read = jdbc_query_scan(spark, url, dbtable="numbers", driver=DRIVER, predicates=ranges)
    assert 1 < read.rdd.getNumPartitions() == len(ranges) <= 4
    assert sorted(r["id"] for r in read.collect()) == list(range(len(numbers)))
    assert balanced_ranges(spark, url, "(SELECT * FROM numbers WHERE \"id\" < 0) no_rows", '"k"', 4, driver=DRIVER) == []
    assert len(balanced_ranges(spark, url, "(SELECT * FROM numbers WHERE \"k\" BETWEEN 2 AND 301) few_rows", '"k"', 4, driver=DRIVER)) == 4
