"""Approximate reports within their bounds, and stored-order arrays."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgernest import jobs
from ledgernest.operators.quality import repeated_keys
from paths import ODD, SMALL


def test_approx_customers_within_five_percent(spark):
    exact = {r.country: r.customers for r in jobs.balance_by_country(spark, ODD).collect()}
    approx = {r.country: r.approx_customers for r in jobs.approx_customers_per_country(spark, ODD).collect()}
    assert set(exact) == set(approx)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.05 * n


def test_approx_profile_within_five_percent(spark):
    exact = {(r.table_name, r.column_name): r for r in jobs.input_profile(spark, ODD).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_input_profile(spark, ODD).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a.n_rows, a.n_null) == (e.n_rows, e.n_null)
        assert abs(a.approx_distinct - e.n_distinct) <= 0.05 * e.n_distinct


def test_quantiles_meet_rank_bound(spark):
    balances = sorted(
        r[0] for r in duckdb.sql(f"SELECT balance FROM '{ODD}/account_data.parquet' WHERE balance IS NOT NULL").fetchall()
    )
    n = len(balances)
    rows = jobs.balance_quantiles_approx(spark, ODD).collect()
    assert [round(r.q, 2) for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in rows:
        at_most = sum(1 for b in balances if b <= r.balance)
        below = sum(1 for b in balances if b < r.balance)
        assert r.balance in balances
        assert at_most >= (r.q - 0.01) * n and below <= (r.q + 0.01) * n


def _stored_order(folder, table, key_col):
    rows = duckdb.sql(
        f"SELECT customerId, {key_col} FROM read_parquet('{folder}/{table}.parquet', file_row_number=true) "
        "WHERE customerId IS NOT NULL ORDER BY file_row_number"
    ).fetchall()
    order = {}
    for key, child in rows:
        order.setdefault(key, []).append(child)
    return order


def test_file_order_arrays_follow_stored_rows(spark):
    for folder in [SMALL, ODD]:
        accounts = _stored_order(folder, "account_data", "accountId")
        addresses = _stored_order(folder, "address_data", "addressId")
        summary = {r.customerId: r for r in jobs.account_summary_file_order(spark, folder).collect()}
        for key, row in summary.items():
            assert [a.accountId for a in row.accounts] == accounts.get(key, [])
        document = {r.customerId: r for r in jobs.customer_document_file_order(spark, folder).collect()}
        for key, row in document.items():
            assert [a.addressId for a in row.address] == addresses.get(key, [])
            assert [a.accountId for a in row.accounts] == accounts.get(key, [])


def test_file_order_spans_files_in_name_order(spark, tmp_path):
    from ledgernest.plans.summary import account_summary_file_order
    from ledgernest.sources import tables

    customers = spark.createDataFrame([("K1", "a", "b")], "customerId string, forename string, surname string")
    # Files written so that name order differs from writing order and from key order.
    parts = {"b.parquet": [("K1", "A1", 1), ("K1", "A0", 2)], "a.parquet": [("K1", "A9", 3)], "c.parquet": [("K1", "A5", 4)]}
    folder = tmp_path / "account_data.parquet"
    folder.mkdir()
    for name, rows in parts.items():
        columns = list(zip(*rows))
        table = pa.table({"customerId": columns[0], "accountId": columns[1], "balance": pa.array(columns[2], pa.int64())})
        pq.write_table(table, folder / name)
    accounts = tables.read_accounts_with_position(spark, str(tmp_path))
    row = account_summary_file_order(customers, accounts).first()
    assert [a.accountId for a in row.accounts] == ["A9", "A1", "A0", "A5"]


def test_repeated_keys_are_counted_after_one_shuffle(spark):
    rows = [("A", 1), ("A", 1), ("A", None), ("B", 2), (None, 3), (None, 3), ("C", None), ("C", None)]
    found = repeated_keys(spark.createDataFrame(rows, "id string, n int"), "id", ["n"])
    assert sorted(map(tuple, found.collect())) == [("A", 3, 2), ("C", 2, 1)]
    # No task gathers the keys of a whole file before they are dealt out.
    assert found._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1
