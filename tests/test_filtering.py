"""Narrowing operators: views, filters, column lists, previews."""

import pytest

from tableferry.operators.filtering import filter_rows, preview, register_view, select_columns


@pytest.fixture()
def stores(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/store_registry.parquet")


def test_blank_filter_keeps_every_row(stores):
    for blank in (None, "", "   ", "\t\n"):
        assert filter_rows(stores, blank).count() == stores.count()


def test_filter_must_be_one_predicate(stores):
    with pytest.raises(Exception):
        filter_rows(stores, "store_type = 'hosted' LIMIT 10")
    with pytest.raises(Exception):
        filter_rows(stores, "no_such_column = 1")


def test_null_predicate_drops_the_row(spark, stores):
    got = filter_rows(stores, "disabled = false").count()
    assert got == stores.where("disabled IS NOT NULL AND NOT disabled").count()


def test_view_name_qualifies_columns_and_feeds_subqueries(spark, stores, sf0001):
    view = register_view(stores, "stores_view")
    try:
        hosted = filter_rows(view, "stores_view.store_type = 'hosted'")
        assert hosted.count() == stores.where("store_type = 'hosted'").count()
        pm = spark.read.parquet(f"{sf0001}/path_map.parquet")
        known = filter_rows(pm, "filesystem IN (SELECT store_key FROM stores_view)")
        assert known.count() == pm.join(stores, pm.filesystem == stores.store_key, "left_semi").count()
    finally:
        spark.catalog.dropTempView("stores_view")


def test_select_columns_keeps_the_given_order(stores):
    assert select_columns(stores, ["name", "store_key"]).columns == ["name", "store_key"]
    assert select_columns(stores, None).columns == stores.columns


def test_preview_without_order_returns_n_rows(stores):
    assert preview(stores, 5).count() == 5
    assert preview(stores.limit(3), 10).count() == 3
