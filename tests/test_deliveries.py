"""Series delivered in parts whose readings have different fields, and the clean-up of replaced tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vaxlake.config import Layout, RunContext
from vaxlake.plans import layers
from vaxlake.sources.catalog import create_database, publish_table, register, remove_superseded, table_folder, table_versions

# Documents made up for the test: the second delivery has a new field, and a total that is a whole number.
OLD = [
    {"country": "Aland", "iso_code": "AAA", "data": [{"date": "2021-01-01", "total_vaccinations": 5, "total_vaccinations_per_hundred": 1}, None]},
    {"country": "Aland", "iso_code": "AAA", "data": [{"date": "2021-01-01", "total_vaccinations": 5, "total_vaccinations_per_hundred": 1}]},
    {"country": "Empty", "iso_code": "EEE", "data": []},
]
NEW = [{"country": "Bland", "iso_code": None, "data": [{"date": "2021-13-01", "total_vaccinations": 7, "total_boosters": 3, "total_vaccinations_per_hundred": 1.5, "note": None}]}]


def deliver(spark, folder, layout, docs, name):
    path = f"{folder}/{name}"
    os.makedirs(path)
    with open(f"{path}/part.json", "w") as f:
        json.dump(docs, f, indent=1)
    ctx = RunContext(layout=layout)
    return layers.append_series_from_json(spark, path, ctx), path, ctx


@pytest.mark.parametrize("parts", [(OLD, NEW), (NEW, OLD)])
def test_fields_of_any_delivery_stay(spark, tmp_path, parts):
    layout = Layout.unique(str(tmp_path / "lake"))
    deliver(spark, tmp_path, layout, parts[0], "first")
    before = spark.table(layout.table_name("silver", "s_vaccinations"))
    assert ("total_boosters" in before.columns) == (parts[0] is NEW)
    silver, path, ctx = deliver(spark, tmp_path, layout, parts[1], "second")
    layers.append_series_from_json(spark, path, ctx)  # repeating a load adds nothing
    rows = silver.table(spark)
    got = sorted((r["country"], r["iso_code"], str(r["date"]), r["total_vaccinations"], r["total_boosters"], r["total_vaccinations_per_hundred"]) for r in rows.collect())
    assert got == sorted([("Aland", "AAA", "2021-01-01", 5, None, 1.0)] * 2 + [("Aland", "AAA", "None", None, None, None), ("Bland", None, "None", 7, 3, 1.5)], key=str)
    assert rows.select("updated_at").distinct().count() == 2
    bronze = spark.table(layout.table_name("bronze", "b_vaccinations"))
    assert bronze.count() == 4
    assert bronze.select(F.explode("data.total_boosters").alias("n")).where("n = 3").count() == 1


def test_superseded_versions_are_removed_once(spark, scratch):
    create_database(spark, "cat_gone", f"{scratch}/db")
    publish_table(spark.range(9), "cat_gone.other", f"{scratch}/db/other")
    publish_table(spark.range(5), "cat_gone.t", f"{scratch}/db/t")
    assert remove_superseded(spark, "cat_gone.t") == []
    os.makedirs(f"{scratch}/db/t/not-ours")
    first = table_folder(spark, "cat_gone.t")
    publish_table(spark.range(3), "cat_gone.t", f"{scratch}/db/t")
    gone = remove_superseded(spark, "cat_gone.t")
    assert len(gone) == 1 and first.endswith(gone[0].rsplit("/", 1)[1])
    assert not os.path.exists(gone[0]) and os.path.exists(f"{scratch}/db/t/not-ours")
    assert remove_superseded(spark, "cat_gone.t") == []
    assert spark.table("cat_gone.t").count() == 3 and spark.table("cat_gone.other").count() == 9


def test_rollback_restores_all_layers_or_none(spark, tmp_path):
    layout = Layout.unique(str(tmp_path / "lake"))

    def refresh(total: int) -> None:
        """A whole refresh from files made up for the test."""
        folder = tmp_path / f"raw{total}"
        os.makedirs(folder / "series")
        (folder / "places.csv").write_text("location,iso_code,vaccines,last_observation_date\nAland,AAA,x,2021-01-01\n")
        docs = [{"country": "Aland", "iso_code": "AAA", "data": [{"date": "2021-01-01", "total_vaccinations": total}]}]
        (folder / "series" / "a.json").write_text(json.dumps(docs))
        layers.full_refresh(spark, str(folder / "places.csv"), str(folder / "series"), RunContext(layout=layout))

    def state() -> tuple:
        gold = spark.table(layout.table_name("gold", "g_vaccinations")).first()
        stamps = [spark.table(layout.table_name(a, t)).first()[c] for a, t, c in (("bronze", "b_location", "ingest_dt"), ("bronze", "b_vaccinations", "ingest_dt"), ("silver", "s_location", "updated_at"), ("silver", "s_vaccinations", "updated_at"))]
        return gold["total_vaccinations"], {gold["updated_at"], *stamps}

    refresh(5)
    first = state()
    with pytest.raises(layers.NoEarlierVersion):
        layers.roll_back(spark, layout)
    assert state() == first and len(first[1]) == 1
    refresh(6)
    second = state()
    # A rollback that stopped after one table is completed by the next one.
    name = layout.table_name("silver", "s_location")
    earlier = table_versions(spark, name)[1:]
    register(spark, name, earlier[0].folder, versions=earlier)
    layers.roll_back(spark, layout)
    assert state() == first != second
    refresh(7)
    assert state()[0] == 7
    layers.roll_back(spark, layout)
    assert state() == first
    with pytest.raises(layers.NoEarlierVersion):
        layers.roll_back(spark, layout)
    assert state() == first
