"""Baskets that are paired in blocks, users on the way to buying, and returning visitors."""

from __future__ import annotations

import datetime as dt
import random

from quarry.operators import weblog

SHOP_SCHEMA = "id BIGINT, userid BIGINT, item_id BIGINT, behavior_type INT, item_category BIGINT, date STRING"


def test_visitors_belong_to_their_first_day(spark):
    def line(ip, time):
        return (f'{ip} - - [{time} +0800] "GET /a HTTP/1.1" 200 5 "-" "agent"',)

    lines = [line("a", "01/Mar/2025:23:59:59"), line("a", "03/Mar/2025:00:00:00"), line("a", "03/Mar/2025:08:00:00"),
             line("b", "01/Mar/2025:10:00:00"), line("c", "03/Mar/2025:10:00:00"),
             line("b", "31/Feb/2025:10:00:00"), line("b", "02/Mar/2025:24:00:00")]
    got = weblog.visitor_retention(spark.createDataFrame(lines, "line STRING")).collect()
    first, third = dt.date(2025, 3, 1), dt.date(2025, 3, 3)
    assert sorted(map(tuple, got)) == [(first, first, 2, 1.0), (first, third, 1, 0.5), (third, third, 1, 1.0)]
