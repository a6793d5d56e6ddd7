"""Jobs without reference SQL, checked against straightforward Python over the
same sf0.01 tables (or against their stated error bounds)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata

import os

import pytest

from quarry.plans import  streams
from quarry.session import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request) -> str:
    return os.path.join(data_root(), request.param)


def _is_cjk(ch: str) -> bool:
    return 0x3400 <= ord(ch) <= 0x4DBF or 0x4E00 <= ord(ch) <= 0x9FFF


def _is_word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return (cat.startswith("L") or cat == "Nd") and not _is_cjk(ch)


def _runs(text: str):
    """(kind, start, end) of maximal word runs and CJK runs."""
    i, n = 0, len(text)
    while i < n:
        kind = "w" if _is_word(text[i]) else "c" if _is_cjk(text[i]) else None
        if kind is None:
            i += 1
            continue
        j = i
        while j < n and (_is_word(text[j]) if kind == "w" else _is_cjk(text[j])):
            j += 1
        yield kind, i, j
        i = j


def analyze(text: str) -> list[str]:
    low = text.lower()
    out = []
    for kind, i, j in _runs(low):
        run = low[i:j]
        if kind == "w":
            out.append(run)
        else:
            out += list(run) + [run[k:k + 2] for k in range(len(run) - 1)]
    return out


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _activity_lines(spark, sf001):
    return [(r.path, r.line_no, r.line) for r in read_table(spark, sf001, "landing_lines")
            .where("path LIKE 'landing/activity/%'").collect()]


def _object(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_price_quantiles_are_close_in_rank_and_value(spark, sf001):
    prices = {}
    for r in streams.order_msgs_parse(spark, sf001).collect():
        prices.setdefault(r.province_id, []).append(r.order_price)
    got = {r.province_id: r for r in streams.approx_order_price_quantiles(spark, sf001).collect()}
    assert set(got) == set(prices)
    for pid, values in prices.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_pos = math.ceil(q * n)
            value = got[pid][col]
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1e-9
            assert abs(value - values[exact_pos - 1]) <= 0.05 * abs(values[exact_pos - 1])


def _latest_articles(spark, folder):
    best = {}
    for r in read_table(spark, folder, "articles").collect():
        if r.id is None:
            continue
        aid = r.id[:-2] if r.id.endswith(".0") else r.id
        key = (r.workbook, r.row_num)
        if aid not in best or key > best[aid][0]:
            best[aid] = (key, r)
    return {aid: r for aid, (_, r) in best.items()}


def test_article_loads_and_search_then_fetch(spark, sf001):
    from quarry.plans import articles
    latest = _latest_articles(spark, sf001)
    qualifiers = {"title": "title", "origin": "from", "time": "time",
                  "read_count": "readCount", "content": "content"}
    want_cells = {(aid, "article", q, getattr(r, f).encode())
                  for aid, r in latest.items() for f, q in qualifiers.items()
                  if getattr(r, f) is not None}
    got_cells = {(r.row_key, r.family, r.qualifier, bytes(r.value))
                 for r in articles.articles_dual_load(spark, sf001).collect()}
    assert got_cells == want_cells
    want_hits = {aid: (r.title, r.content) for aid, r in latest.items()
                 if r.title is not None and "ka" in analyze(r.title)}
    got_hits = {r.article_id: (r.title, r.content)
                for r in articles.articles_search_then_fetch(spark, sf001).collect()}
    assert got_hits == want_hits


def test_hourly_sales_in_one_batch_equal_plain_hourly_sums(spark, sf001):
    from decimal import Decimal
    want = {}
    msgs = {(r.topic, r.partition, r.offset): r for r in
            read_table(spark, sf001, "order_msgs").collect()}
    ts = {k: v.timestamp for k, v in msgs.items()}
    for r in streams.order_msgs_parse(spark, sf001).collect():
        hour = ts[(r.topic, r.partition, r.offset)].replace(minute=0, second=0, microsecond=0)
        o, s = want.get((hour, r.province_id), (0, Decimal(0)))
        price = Decimal(repr(r.order_price)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        want[(hour, r.province_id)] = (o + 1, s + price)
    got = {(r.window_start, r.province_id): (r.orders, r.sales)
           for r in streams.stream_hourly_sales_watermark(spark, sf001).collect()}
    assert got == want
