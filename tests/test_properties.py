"""Checks of jobs whose exact answer depends on file order or on ties."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from shelfcast import jobs


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _rows(con, sql):
    return sorted(tuple(str(v) for v in r) for r in con.sql(sql).fetchall())


def _spark_rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_purchase_order_upsert_keeps_last_row_in_file_order(spark, odd):
    want = _rows(duckdb.connect(), f"""
        select purchase_order_id, supplier_id, product_id, ordered_date, expected_date, received_date, quantity
        from (select *, row_number() over (partition by purchase_order_id order by file_row_number desc) rn
              from read_parquet('{odd}/fact_purchase_order.parquet', file_row_number = true))
        where rn = 1""")
    assert _spark_rows(jobs.purchase_order_upsert(spark, odd)) == want


def test_inventory_snapshot_upsert_keeps_last_recount(spark, odd):
    want = _rows(duckdb.connect(), f"""
        select snapshot_date, product_id, on_hand_qty, on_order_qty, reorder_point_qty, safety_stock_qty
        from (select *, row_number() over (partition by snapshot_date, product_id order by file_row_number desc) rn
              from read_parquet('{odd}/fact_inventory_snapshot.parquet', file_row_number = true))
        where rn = 1""")
    assert _spark_rows(jobs.inventory_snapshot_upsert(spark, odd)) == want


def test_order_feed_load_in_one_batch(spark, odd):
    con = duckdb.connect()
    con.sql(f"create view dim_product as select * from read_parquet('{odd}/dim_product.parquet')")
    con.sql(f"""create view o as select *, order_id is not null and order_date is not null
                and customer_id is not null as ok from read_parquet('{odd}/fact_order.parquet')""")
    con.sql(f"""create view l as select *, order_id is not null and line_no is not null and product_id is not null
                and quantity is not null and returned_qty is not null and unit_price_minor is not null
                and unit_cost_minor is not null and coalesce(line_no > 0, true) and coalesce(quantity > 0, true)
                and coalesce(returned_qty between 0 and quantity, true) and coalesce(unit_price_minor > 0, true)
                and coalesce(unit_cost_minor > 0, true) as ok
                from read_parquet('{odd}/fact_order_line.parquet', file_row_number = true)""")
    want = dict(((t, k), n) for t, k, n in con.sql("""
        with loaded_orders as (select distinct order_id from o where ok),
        valid as (select *, order_id in (select order_id from loaded_orders) as has_order,
                         product_id in (select product_id from dim_product) as known from l where ok),
        placed as (select *, min(case when known and has_order then file_row_number end)
                             over (partition by order_id, line_no) as first_loaded from valid),
        lines as (
            select case when file_row_number > first_loaded then 'key'
                        when file_row_number = first_loaded then 'loaded'
                        else 'reference' end as outcome from placed
            union all select 'rule' from l where not ok)
        select 'fact_order', 'rule', count(*) from o where not ok having count(*) > 0
        union all select 'fact_order', 'loaded', count(*) from loaded_orders
        union all select 'fact_order', 'key', (select count(*) from o where ok) - (select count(*) from loaded_orders)
        union all select 'fact_order_line', outcome, count(*) from lines group by outcome
    """).fetchall() if n)
    got = {(r.table_name, r.outcome): r.rows for r in jobs.order_feed_stream_load(spark, odd).collect()}
    assert got == want


def _exact_buckets(n):
    q, r = divmod(n, 5)
    return {b: q + (1 if b <= r else 0) for b in range(1, 6)}


def test_rfm_buckets_have_ntile_sizes_and_respect_order(spark, odd):
    rows = jobs.rfm_quintile_scores(spark, odd).collect()
    n = len(rows)
    for value, score, flip in (("orders", "frequency_score", False), ("net_sales_minor", "monetary_score", False),
                               ("recency_days", "recency_score", True)):
        sizes = {}
        for r in rows:
            b = 6 - r[score] if flip else r[score]
            sizes[b] = sizes.get(b, 0) + 1
        assert sizes == _exact_buckets(n)
        ordered = sorted(rows, key=lambda r: r[value])
        buckets = [6 - r[score] if flip else r[score] for r in ordered]
        for a, b, ra, rb in zip(buckets, buckets[1:], ordered, ordered[1:]):
            assert a <= b or ra[value] == rb[value]


def test_approximate_rfm_within_one_percent_of_rank(spark, odd):
    exact = jobs.rfm_quintile_scores(spark, odd).collect()
    approx = {r.customer_id: r for r in jobs.customer_rfm_approx(spark, odd).collect()}
    n = len(exact)
    slack = math.ceil(0.01 * n)
    q, r = divmod(n, 5)

    def bucket_at(pos):
        return pos // (q + 1) + 1 if pos < r * (q + 1) else r + (pos - r * (q + 1)) // q + 1

    for value, score, flip in (("orders", "frequency_score", False), ("net_sales_minor", "monetary_score", False),
                               ("recency_days", "recency_score", True)):
        values = sorted(x[value] for x in exact)
        first = {}
        last = {}
        for i, v in enumerate(values):
            first.setdefault(v, i)
            last[v] = i
        for x in exact:
            lo = max(0, first[x[value]] - slack)
            hi = min(n - 1, last[x[value]] + slack)
            got = approx[x.customer_id][score]
            got = 6 - got if flip else got
            assert bucket_at(lo) <= got <= bucket_at(hi)
