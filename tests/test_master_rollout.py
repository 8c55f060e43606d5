"""A new master goes live together with its fact and report, or nothing changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martguard.plans import master_rollout, uploads
from martguard.session import read_table, scratch_database
from tests.conftest import data_folder, duck, rows_of

ROLLOUT_MONTHS_SQL = """
WITH f AS (SELECT r.datekey, r.product, r.filled_amt, c.item_class_group AS was FROM rx_sales_raw r
           LEFT JOIN product_master m ON r.product = m.product LEFT JOIN atc_class_map c ON m.atc = c.atc),
n AS (SELECT r.datekey, r.product, r.filled_amt, m.Product AS known, c.item_class_group AS now FROM rx_sales_raw r
      LEFT JOIN merged m ON r.product = m.Product LEFT JOIN atc_class_map c ON m.ATC = c.atc),
b AS (SELECT datekey, coalesce(sum(filled_amt) FILTER (WHERE was IS NULL), 0) AS b FROM f GROUP BY datekey),
a AS (SELECT datekey, count(DISTINCT product) FILTER (WHERE known IS NULL) AS o,
             coalesce(sum(filled_amt) FILTER (WHERE now IS NULL), 0) AS a FROM n GROUP BY datekey)
SELECT a.datekey, o::BIGINT AS orphan_products, b::BIGINT AS unclassified_before, a::BIGINT AS unclassified_after,
       sum(a) OVER () <= sum(b) OVER () AS released
FROM a JOIN b ON a.datekey IS NOT DISTINCT FROM b.datekey
"""


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_rollout_equals_sql(spark, dataset):
    folder = data_folder(dataset)
    con = duck(folder)
    con.register("merged", uploads.product_master_consolidate(spark, folder).toArrow())
    expected = sorted(con.sql(ROLLOUT_MONTHS_SQL).fetchall(), key=repr)
    assert rows_of(master_rollout.market_master_rollout(spark, folder)) == expected


def test_master_fact_and_report_change_together_or_not_at_all(spark):
    folder = data_folder("sf0.001")
    raw, master, mapping = (read_table(spark, folder, t) for t in ("rx_sales_raw", "product_master", "atc_class_map"))
    database = scratch_database(spark, "rollout")

    def seen():
        return [rows_of(spark.table(f"{database}.{name}")) for name in master_rollout.PUBLISHED]

    master_rollout.market_master_rollout(spark, folder, database).collect()
    start = seen()
    for worse in (master.limit(0), master.where(F.col("atc").isNull())):
        assert not master_rollout.roll_out_master(worse, raw, mapping, database).first()["released"]
        assert seen() == start
    code = mapping.where(F.col("atc").isNotNull()).first()["atc"]
    sold = raw.select("product").distinct().withColumn("atc", F.lit(code))
    better = master.limit(0).unionByName(sold, allowMissingColumns=True)
    assert master_rollout.roll_out_master(better, raw, mapping, database).first()["released"]
    after = seen()
    assert after[0] == rows_of(better) and all(row[6] for row in after[1]) and after[2] != start[2]
