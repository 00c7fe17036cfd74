"""Distances, cohorts, complaint words and lateness shifts on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.plans.distance import COORDINATES, great_circle_km, lateness_by_distance
from marketlens.plans.insights import review_complaint_words
from marketlens.plans.retention import customer_cohort_retention
from marketlens.plans.shifts import seller_lateness_shifts
from marketlens.sources.tables import Tables
from shop import customer, item, order, seller, shop


def test_distances_along_the_earth(spark):
    quarter = 6371 * 3.141592653589793 / 2
    cases = [(0, 0, 0, 0, 0.0), (0, 0, 0, 90, quarter), (90, 0, -90, 77, 2 * quarter), (-23.55, -46.63, -22.91, -43.17, 360.6)]
    for *points, km in cases:
        got = spark.range(1).select(great_circle_km(*[F.lit(float(p)) for p in points])).first()[0]
        assert got == pytest.approx(km, abs=1.0)


def test_lateness_per_distance_with_one_coordinate_per_prefix(spark, tmp_path):
    places = [(1, 0.0, 0.0, "a", "A"), (1, 0.0, 0.0, "A ", None), (1, 0.0, 2.0, "a", "A"), (2, 0.0, 9.0, "b", "B")]
    tables = shop(
        spark, geolocation=places, customers=[customer("c1", "u", "N", 2), customer("c2", "u", "N", 1), customer("c3", "u", "N", 3)],
        sellers=[seller("s", "N", 1)], items=[item(o, "p", "s", 1) for o in ("o1", "o1", "o2", "o3")],
        orders=[order("o1", "c1", "delivered", "2017-01-01", "2017-01-05", "2017-01-08"),
                order("o2", "c2", "delivered", "2017-01-01", None, "2017-01-08"),
                order("o3", "c3", "delivered", "2017-01-01", "2017-01-09", "2017-01-08")])
    # Prefix 1 lies at longitude 1, so 8 degrees or 890 km from prefix 2.
    got = {tuple(r) for r in lateness_by_distance(tables, str(tmp_path)).collect()}
    assert got == {(500, 3.0, 100.0, 1), (0, None, 0.0, 1), (None, -1.0, 0.0, 1)}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/{COORDINATES}").collect()} == {(1, 0.0, 1.0), (2, 0.0, 9.0)}


def test_cohorts_follow_people_not_entries(spark):
    orders = [order(*o) for o in (
        ("o1", "c1", "delivered", "2017-01-31 23:00:00"), ("o1", "c1", "delivered", "2017-01-31 23:00:00"),
        ("o2", "c2", "shipped", "2017-03-01"), ("o3", "c3", "delivered", "2017-01-02"), ("o4", "c4", "canceled", "2016-12-01"),
        ("o5", "c4", "delivered", "2017-03-31"), ("o6", "c9", "delivered", "2017-01-01"), ("o7", "c3", "delivered", "2017-01-03"))]
    people = [customer("c1", "u1", "N"), customer("c2", "u1", "S"), customer("c3", "u2", "N"), customer("c4", "u3", "N")]
    got = {tuple(r) for r in customer_cohort_retention(shop(spark, orders=orders, customers=people)).collect()}
    january, march = dt.date(2017, 1, 1), dt.date(2017, 3, 1)
    assert got == {(january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5), (march, 0, 1, 1, 1.0)}


def test_words_with_accents_emoji_and_repeats(spark):
    rows = [("r1", "o1", 1, "Não", "não chegou!! NÃO\r\nchegou2vezes 😡"), ("r1", "o1", 1, "Não", "não chegou!! NÃO\r\nchegou2vezes 😡"),
            ("r2", "o2", 5, None, "chegou nao"), ("r3", "o3", 5, "👍", "123"), ("r4", "o4", 4, None, None), ("r5", "o5", 2, "𝒳y", None)]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                          "review_comment_title string, review_comment_message string")
    got = {r.word: (r.reviews, r.low_reviews, round(r.lift, 6)) for r in review_complaint_words(Tables({"order_reviews": reviews})).collect()}
    assert got == {"não": (1, 1, 1.5), "chegou": (2, 1, 0.75), "vezes": (1, 1, 1.5), "nao": (1, 0, 0.0), "𝒳y": (1, 1, 1.5)}
    happy = Tables({"order_reviews": reviews.where("review_score > 2")})
    assert {r.lift for r in review_complaint_words(happy).collect()} == {None}


def test_planted_shifts_are_found_and_steady_sellers_left_alone(spark):
    chance, orders, items = random.Random(4), [], []

    def deliver(seller_id: str, levels: list[tuple[int, int]]) -> None:
        day = dt.date(2017, 1, 1)
        for days, level in levels:
            for _ in range(days):
                due = day + dt.timedelta(days=10)
                name = f"{seller_id}{day}"
                late = due + dt.timedelta(days=level + chance.choice((-1, 0, 1)))
                orders.append(order(name, "c", "delivered", str(day), str(due), str(late)))
                items.extend(item(name, "p", seller_id, 1, n=n) for n in (1, 2))
                day += dt.timedelta(days=1)

    deliver("slipping", [(60, -3), (50, 2), (40, -4)])
    deliver("steady", [(150, -3)])
    deliver("small", [(20, -3)])
    deliver("short change", [(30, -3), (20, 5)])
    tables = shop(spark, orders=orders, items=items, sellers=[seller(s, "N") for s in ("slipping", "steady", "small", "short change")])
    found: dict[str, list] = {}
    for r in sorted(seller_lateness_shifts(tables).collect(), key=lambda r: r.from_date):
        found.setdefault(r.seller_id, []).append(r)
    assert [r.deliveries for r in found["slipping"]] == [60, 50, 40]
    assert [r.from_date for r in found["slipping"]] == [dt.date(2017, 1, 1), dt.date(2017, 3, 2), dt.date(2017, 4, 21)]
    assert found["slipping"][0].shift_days is None
    assert [round(r.shift_days) for r in found["slipping"][1:]] == [5, -6]
    assert [r.deliveries for r in found["steady"]] == [150]
    assert "small" not in found and sum(r.deliveries for r in found["short change"]) == 50
