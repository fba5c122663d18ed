"""Lookups by key value, duplicate keys, and shop-name attributes."""

import pytest

from shelfcast.functions.shops import shop_city, shop_location
from shelfcast.operators import enrich
from shelfcast.sources.tables import DuplicateKeyError


def test_lookup_matches_by_id_not_position(spark):
    items = spark.createDataFrame([(1, 7, "a"), (0, 5, "b")], "item_id bigint, item_category_id bigint, note string")
    facts = spark.createDataFrame([(0, "x"), (9, "y"), (0, "z")], "item_id bigint, note string")
    dim = enrich.profile_dimension(items, "item_id")
    out = {(r.item_id, r.note): (r.item_category_id, r.note_r) for r in enrich.lookup(facts, dim).collect()}
    assert out == {(0, "x"): (5, "b"), (0, "z"): (5, "b"), (9, "y"): (None, None)}
    assert enrich.lookup(facts, dim).columns == ["item_id", "note", "item_category_id", "note_r"]


def test_repeated_dimension_key_fails(spark):
    items = spark.createDataFrame([(1, 7), (1, 8)], "item_id bigint, item_category_id bigint")
    with pytest.raises(DuplicateKeyError):
        enrich.profile_dimension(items, "item_id")


def test_large_dimension_is_not_broadcast(spark):
    items = spark.createDataFrame([(i, i % 3) for i in range(50)], "item_id bigint, item_category_id bigint")
    facts = spark.createDataFrame([(i,) for i in range(10)], "item_id bigint")
    dim = enrich.profile_dimension(items, "item_id")
    plan = enrich.lookup(facts, dim, broadcast_limit=10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan.lower()
    assert enrich.lookup(facts, dim, broadcast_limit=10).count() == 10


# Shop names made up for the test; the keywords are the mall and online ones.
NAMES = [
    ('Омск ТЦ "Заря", 2', "Омск", "shop. center"),
    ("Интернет-магазин Север", "Интернет-магазин", "Online"),
    ("Тула Онлайн ТРК", "Тула", "shop. center"),
    ("Уфа ВЕТКА", "Уфа", "shop. center"),
    ("Уфа тц", "Уфа", "other"),
    ("Нижний Тагил", "Нижний", "other"),
    ("!Пермь центр", "!Пермь", "other"),
    ("  Сочи ТРЦ", "Сочи", "shop. center"),
    ("Омск ТК", "Омск", "shop. center"),
    ("Белово TЦ Маяк", "Белово", "other"),
    ("Ключ\u001fград ТК", "Ключ", "shop. center"),
    ("", None, "other"),
    ("   ", None, "other"),
    (None, None, "other"),
]


def test_shop_city_and_location(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAMES], "shop_name string")
    got = [(r[0], r[1]) for r in df.select(shop_city("shop_name"), shop_location("shop_name")).collect()]
    assert got == [(c, loc) for _, c, loc in NAMES]
