"""The scheduled refresh, the command line, the exports and the monthly partitions, run as a whole."""

from __future__ import annotations

import threading

import pytest

from martlet.__main__ import main
from martlet.plans import exports, modelling, refresh
from martlet.plans.ingest import LOADERS
from martlet.sources.tables import RawTables, landed_path
from martlet.sources.warehouse import Warehouse
from tests.conftest import as_multiset, data_dir

FOLDER = "sf0.001"
STORED = [refresh.FACT_TABLE, *refresh.MART_ORDER]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("refresh")), "refresh_test")


@pytest.fixture(scope="module")
def first_run(spark, warehouse):
    return refresh.daily_modelling_refresh(spark, data_dir(FOLDER), warehouse)


def _stored(warehouse):
    return {name: as_multiset(warehouse.table(name).collect()) for name in STORED}


def test_refresh_stores_every_mart(spark, warehouse, first_run):
    stored = _stored(warehouse)
    for name in STORED:
        assert stored[name] == as_multiset(refresh.compute_mart(spark, data_dir(FOLDER), name).collect()), name
    assert dict(first_run.tables.collect()) == {name: sum(rows.values()) for name, rows in stored.items()}
    sales = sorted(r["total_sales"] for r in warehouse.table("product_sales_performance").collect())
    assert (first_run.worst_product["total_sales"], first_run.best_product["total_sales"]) == (sales[0], sales[-1])


def test_refresh_stopped_and_run_again_ends_in_the_same_tables(spark, warehouse, first_run, monkeypatch):
    want, replace = _stored(warehouse), Warehouse.replace

    def stop_midway(self, df, name, *args):
        if name == "monthly_sales":
            raise RuntimeError("stopped")
        return replace(self, df, name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace", stop_midway)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.daily_modelling_refresh(spark, data_dir(FOLDER), warehouse)
    assert _stored(warehouse) == want
    again = refresh.daily_modelling_refresh(spark, data_dir(FOLDER), warehouse)
    assert _stored(warehouse) == want
    assert (again.best_product, again.worst_product) == (first_run.best_product, first_run.worst_product)


def test_csv_exports_read_back_as_stored(spark, warehouse, first_run, tmp_path):
    tables = {name: warehouse.table(name) for name in STORED}
    report = exports.export_tables_csv(spark, tables, str(tmp_path))
    assert [r["table_name"] for r in report.collect()] == STORED
    for name, stored in tables.items():
        read = exports.read_csv(spark, f"{tmp_path}/{name}", stored.schema)
        assert as_multiset(read.collect()) == as_multiset(stored.collect()), name


def test_json_export_reads_back_as_landed(spark):
    landed = RawTables(spark, data_dir(FOLDER))["login_attempts"]
    read = exports.run_export_login_attempts_jsonl(spark, data_dir(FOLDER))
    assert as_multiset(read.collect()) == as_multiset(landed.select(read.columns).collect())


def test_replacing_a_month_keeps_the_files_of_the_others(spark, tmp_path):
    fact, path = modelling.fact_of(RawTables(spark, data_dir(FOLDER))), tmp_path / "fact"
    exports.write_fact_by_month(fact, str(path))
    months = sorted(p.name for p in path.iterdir() if p.is_dir())
    files = {m: {f.name for f in (path / m).glob("*.parquet")} for m in months}
    rows = as_multiset(spark.read.parquet(str(path)).drop("order_month").collect())
    assert rows == as_multiset(fact.collect())
    assert all(len(names) == 1 for names in files.values())

    chosen = months[len(months) // 2]
    exports.write_fact_by_month(fact, str(path), [chosen.split("=")[1]])
    assert as_multiset(spark.read.parquet(str(path)).drop("order_month").collect()) == rows
    for month in months:
        same = files[month] == {f.name for f in (path / month).glob("*.parquet")}
        assert same == (month != chosen), month


def test_command_line(spark, tmp_path, capsys):
    target = ["--warehouse", str(tmp_path), "--database", "command_line_test"]
    main(["ingest", "order", landed_path(data_dir(FOLDER), "order"), *target])
    rows = RawTables(spark, data_dir(FOLDER))["order"].count()
    assert capsys.readouterr().out == f"order\t{rows}\n"
    main(["refresh", data_dir(FOLDER), *target])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[0] for line in lines] == [*STORED, "most popular product", "least popular product"]
    with pytest.raises(SystemExit):
        main(["full-refresh", "order=somewhere", *target])
    message = capsys.readouterr().err
    assert all(table in message for table in LOADERS if table != "order")


def test_marts_are_written_side_by_side(spark, tmp_path):
    class Watched(Warehouse):
        writing, most = 0, 0

        def replace(self, *args, **options):
            with lock:
                Watched.writing += 1
                Watched.most = max(Watched.most, Watched.writing)
            try:
                return super().replace(*args, **options)
            finally:
                with lock:
                    Watched.writing -= 1

    lock = threading.Lock()
    built = refresh.build_marts(RawTables(spark, data_dir("sf0.001")), Watched(spark, str(tmp_path), "side_by_side"))
    assert [r["table_name"] for r in built.tables.collect()] == [refresh.FACT_TABLE, *refresh.MART_ORDER]
    assert Watched.most > 1
