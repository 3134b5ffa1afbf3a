"""CSV exports bind by column name and tolerate the usual export quirks."""

from __future__ import annotations

import os

import pytest

from orderlens import jobs
from orderlens.plans.fact import order_fact
from orderlens.sources.readers import MissingSourceError, load_sources, read_csv
from orderlens.sources.schemas import FACT_COLUMNS, ORDER_ITEMS, SOURCE_SCHEMAS
from tests.compare import assert_same_rows


def test_csv_with_bom_reordered_header_tokens_and_newline(spark, scratch):
    # made-up export: byte-order mark, columns out of order, NA tokens, a quoted line break
    path = os.path.join(scratch, "order_items.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿price,order_id,seller_id,order_item_id,product_id,freight_value,shipping_limit_date\n")
        fh.write('10.50,o1,"s,1",1,p1,2.00,2017-01-01 00:00:00\n')
        fh.write('NA,o1,s2,2,"p\n2",N/A,\n')
        fh.write("3.25,o2,,x,p3,0,2017-01-02 00:00:00\n")
    df = read_csv(spark, path, ORDER_ITEMS)
    assert df.columns == ORDER_ITEMS.fieldNames()
    rows = sorted(df.collect(), key=lambda r: (r["order_id"], r["freight_value"] is None, r["product_id"]))
    assert rows[0]["price"] == 10.5 and rows[0]["seller_id"] == "s,1" and rows[0]["order_item_id"] == 1
    assert rows[1]["price"] is None and rows[1]["freight_value"] is None and rows[1]["product_id"] == "p\n2"
    assert rows[1]["shipping_limit_date"] is None
    assert rows[2]["order_item_id"] is None and rows[2]["seller_id"] is None


def test_files_of_one_table_may_order_their_columns_differently(spark, scratch):
    # made-up sellers: other column orders, an extra column, a byte-order mark, a quoted line break
    folder = os.path.join(scratch, "sellers one.csv")
    os.makedirs(folder)
    files = {
        "a.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1000,rio,RJ\n",
        "b.csv": "\ufeffseller_state,extra,seller_city,seller_id,seller_zip_code_prefix\r\nSP,x,\"são\nseller_id,paulo\",s2,2000\r\n",
        "c.csv": "seller_id,seller_city\ns3,bahia\n",
        "d.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns4,4000,rio,RJ\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = sorted(map(tuple, read_csv(spark, folder, SOURCE_SCHEMAS["sellers"]).collect()))
    assert rows == [("s1", 1000, "rio", "RJ"), ("s2", 2000, "são\nseller_id,paulo", "SP"), ("s3", None, "bahia", None), ("s4", 4000, "rio", "RJ")]


def test_missing_value_tokens_compare_exactly(spark, scratch):
    # made-up cities, most of which are tokens for a missing value
    path = os.path.join(scratch, "sellers.csv")
    cities = ["#N/A", "<NA>", "-1.#IND", "n/a", "null", '""', " NA ", "  ", "Nan", "na"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n" + "".join(f"s{i},nan,{c},NaN\n" for i, c in enumerate(cities)))
    rows = read_csv(spark, path, SOURCE_SCHEMAS["sellers"]).orderBy("seller_id").collect()
    assert [r["seller_city"] for r in rows] == [None] * 6 + [" NA ", "  ", "Nan", "na"]
    assert {(r["seller_zip_code_prefix"], r["seller_state"]) for r in rows} == {(None, None)}


def test_a_missing_export_is_an_error(spark, scratch):
    with pytest.raises(MissingSourceError):
        read_csv(spark, os.path.join(scratch, "none.csv"), ORDER_ITEMS)


def test_fact_through_exports_equals_the_fact(spark, odd_dir):
    from_csv = jobs.order_fact_from_csv(spark, odd_dir)
    assert from_csv.columns == FACT_COLUMNS
    rows = from_csv.toPandas()
    assert_same_rows(rows, order_fact(load_sources(spark, odd_dir)).toPandas())
    assert jobs.order_fact_from_csv(spark, odd_dir).count() == len(rows)  # replaces the earlier copy


def test_fact_from_csv_exports_equals_fact_from_parquet(spark, odd_dir, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for name in SOURCE_SCHEMAS:
        df = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        target = os.path.join(scratch, f"{name}_dir")
        (df.coalesce(1).write.option("header", True).option("escape", '"').option("nullValue", "")
         .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(target))
        part = [f for f in os.listdir(target) if f.endswith(".csv")][0]
        os.link(os.path.join(target, part), os.path.join(folder, f"{name}.csv"))
    from_csv = order_fact(load_sources(spark, folder, fmt="csv")).toPandas()
    from_parquet = order_fact(load_sources(spark, odd_dir)).toPandas()
    assert_same_rows(from_csv, from_parquet)
