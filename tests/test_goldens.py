"""Recorded and derived answers of the classic jobs, on small inputs built here.

Word lines and scores are the classic ones with recorded answers; people are made up.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import arrays, cells as C, lines, scores, wordcount
from quarry.functions.numbers import int32_to_bytes


def test_word_count_single_space_drops_trailing_empty(spark):
    text = (["hadoop hadoop hbase "] + ["hive hbase hive impala"] * 3 + ["hdfs oozie"]
            + ["spark java java"] * 2 + ["es es flume sqoop"] * 2)
    df = spark.createDataFrame([(t,) for t in text], "line STRING")
    got = {r.word: r["count"] for r in wordcount.word_count_space(df).collect()}
    assert got == {"hive": 6, "es": 4, "hbase": 4, "java": 4, "impala": 3, "flume": 2,
                   "hadoop": 2, "spark": 2, "sqoop": 2, "hdfs": 1, "oozie": 1}
    assert sum(got.values()) == 31


def test_word_count_inner_empty_token_counts(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("   ",), (" a",)], "line STRING")
    got = {r.word: r["count"] for r in wordcount.word_count_space(df).collect()}
    assert got == {"a": 2, "": 2, "b": 1}


def test_top3_per_group(spark):
    data = {"aa": [78, 80, 69, 97], "bb": [98, 97, 78, 34, 92, 32, 23], "cc": [98, 87, 86, 85, 72]}
    rows = [(f"{k} {v}",) for k, vs in data.items() for v in vs] + [("bad line here",), ("dd x",)]
    pairs = lines.parse_pairs(spark.createDataFrame(rows, "line STRING"))
    got = {}
    for r in scores.top_scores_per_key(pairs, 3).orderBy("key", "rank").collect():
        got.setdefault(r.key, []).append(r.score)
    assert got == {"aa": [97, 80, 78], "bb": [98, 97, 92], "cc": [98, 87, 86]}


def test_top3_keeps_equal_scores(spark):
    rows = [("k 5",), ("k 5",), ("k 5",), ("k 5",), ("k 1",)]
    pairs = lines.parse_pairs(spark.createDataFrame(rows, "line STRING"))
    assert [r.score for r in scores.top_scores_per_key(pairs).orderBy("rank").collect()] == [5, 5, 5]


def test_fold_adds_seed_once_whatever_the_partitioning(spark):
    for parts in (1, 2, 7):
        df = spark.range(1, 11, numPartitions=parts).withColumnRenamed("id", "v")
        assert scores.fold_with_seed(df, "v", 100).first().total == 155
    empty = spark.createDataFrame([], "v INT")
    assert scores.fold_with_seed(empty, "v", 100).first().total == 100


def test_array_summary_of_one_to_nine(spark):
    df = spark.createDataFrame([(1, float(q)) for q in range(9, 0, -1)],
                               "l_orderkey BIGINT, l_quantity DOUBLE")
    r = arrays.quantity_stats(df).first()
    assert r.quantities == [float(i) for i in range(1, 10)]
    assert r.evens_x10 == [20.0, 40.0, 60.0, 80.0]
    assert (r.total, r.max_q, r.min_q) == (45.0, 9.0, 1.0)


def _people_cells(spark):
    # Seven made-up people rows of seven cells each; row 0001 is put twice.
    names = {1: "云帆", 2: "晓棠", 3: "柏舟", 4: "若溪", 5: "知远", 6: "映雪", 7: "星河"}
    rows = []
    for i, name in names.items():
        key = f"{i:04d}"
        rows += [(key, "f1", "id", bytearray(i.to_bytes(4, "big")), 1),
                 (key, "f1", "name", bytearray(name.encode()), 1),
                 (key, "f1", "age", bytearray((20 + i).to_bytes(4, "big")), 1),
                 (key, "f2", "sex", bytearray(b"1"), 1),
                 (key, "f2", "address", bytearray(f"street {i}".encode()), 1),
                 (key, "f2", "phone", bytearray(f"1380000000{i}".encode()), 1),
                 (key, "f2", "say", bytearray(b"hello"), 1)]
    rows += [r for r in rows if r[0] == "0001"]
    return spark.createDataFrame(rows, C.CELL_SCHEMA)


def test_people_cell_operations(spark):
    cur = C.current_cells(_people_cells(spark))
    assert cur.count() == 49
    assert C.multi_get(cur, ["0001", "0002", "0003", "0004"]).count() == 28
    assert C.range_scan(cur, "0001", "0003").count() == 14
    assert C.row_filter(cur, "less", "0003").count() == 14
    assert C.family_filter(cur, "F1").count() == 21
    hit = C.value_filter(cur, "帆").collect()
    assert [(r.row_key, r.family, r.qualifier) for r in hit] == [("0001", "f1", "name")]
    kept = C.column_filter(cur, "f1", "name", "equal", "云帆".encode())
    assert sorted((r.row_key, r.qualifier) for r in kept.collect()) == sorted(
        ("0001", q) for q in ["id", "age", "sex", "address", "phone", "say"])


def test_column_filter_lets_rows_without_the_column_pass(spark):
    rows = [("a", "f2", "sex", bytearray(b"1"), 1), ("a", "f1", "name", bytearray(b"x"), 1),
            ("b", "f2", "sex", bytearray(b"0"), 1), ("b", "f1", "name", bytearray(b"y"), 1),
            ("c", "f1", "name", bytearray(b"z"), 1)]
    cur = C.current_cells(spark.createDataFrame(rows, C.CELL_SCHEMA))
    got = sorted(r.row_key for r in C.column_filter(cur, "f2", "sex", "equal", b"1").collect())
    assert got == ["a", "c"]
    strict = C.column_filter(cur, "f2", "sex", "equal", b"1", filter_if_missing=True)
    assert sorted(r.row_key for r in strict.collect()) == ["a"]


def test_cells_to_rows_decodes_ints_and_text(spark):
    cur = _people_cells(spark)
    r = C.cells_to_rows(cur).where("row_key = '0005'").first()
    assert (r.id, r.name, r.age, r.sex, r.say) == (5, "知远", 25, "1", "hello")
    neg = spark.createDataFrame([(-7,)], "v INT").select(int32_to_bytes(F.col("v")).alias("b"))
    assert bytes(neg.first().b) == (-7).to_bytes(4, "big", signed=True)


def test_puts_are_idempotent_and_ties_go_to_greatest_value(spark):
    base = spark.createDataFrame([("r", "f", "q", bytearray(b"a"), 5)], C.CELL_SCHEMA)
    puts = spark.createDataFrame([("r", "f", "q", bytearray(b"b"), 5),
                                  ("r", "f", "q", bytearray(b"\x80"), 5)], C.CELL_SCHEMA)
    once = C.put_cells(base, puts)
    twice = C.put_cells(once, puts)
    assert [bytes(r.value) for r in once.collect()] == [b"\x80"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _people_docs(spark):
    # People made up for this test: (id, age, name, say).
    people = [(21, 33, "Ada Moor", "river stones"), (22, 19, "Bo Lind", "green river"),
              (23, 27, "Cleo Marsh", "quiet hills"), (24, 61, "Dov Reed", "late trains"),
              (25, 22, "Ema Moorfield", "warm bread"), (26, 48, "Finn Ash", "old maps")]
    reqs = [(n, str(n), "index",
             f'{{"id": {i}, "age": {a}, "sex": 1, "name": "{name}", "say": "{say}"}}')
            for n, (i, a, name, say) in enumerate(people, start=1)]
    return spark.createDataFrame(reqs, "seq BIGINT, doc_id STRING, op STRING, body STRING")


def test_name_index_refresh_drops_replaced_names(spark):
    # Made-up rows: row a is renamed, row b keeps its name, row c gets an invalid name.
    base = spark.createDataFrame([("a", "f1", "name", bytearray(b"Ann"), 1),
                                  ("b", "f1", "name", bytearray(b"Bo"), 1),
                                  ("c", "f1", "name", bytearray(b"Cy"), 1)], C.CELL_SCHEMA)
    index = C.name_index(C.current_cells(base))
    puts = spark.createDataFrame([("a", "f1", "name", bytearray(b"Anna"), 2),
                                  ("c", "f1", "name", bytearray(b"\xff"), 2)], C.CELL_SCHEMA)
    current = C.put_cells(base, puts)
    refreshed = C.refresh_name_index(index, current, puts)
    assert sorted(map(tuple, refreshed.collect())) == [("Anna", "a"), ("Bo", "b")]
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, C.name_index(current).collect()))


def test_rows_to_cells_and_back_is_the_identity(spark):
    # Made-up people records, with nulls and a negative number.
    rows = [("k1", 1, "Ann", 30, "1", "street 1", "123", "hi"),
            ("k2", -5, None, None, "0", None, "456", "你好"),
            ("k3", 2147483647, "Zoë", -2147483648, None, "x", None, None)]
    schema = ("row_key STRING, id INT, name STRING, age INT, sex STRING, address STRING, "
              "phone STRING, say STRING")
    df = spark.createDataFrame(rows, schema)
    cells = C.stamp(C.rows_to_cells(df), 1)
    back = C.cells_to_rows(cells)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_top_words_break_ties_by_word(spark):
    df = spark.createDataFrame([("b a c",), ("c b a",), ("d",)], "line STRING")
    got = [(r.rank, r.word, r["count"]) for r in wordcount.top_words(df, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_salary_mean_skips_nulls_and_lower_passes_nulls(spark):
    from quarry.operators import staff
    df = spark.createDataFrame([(1, "ÉMILE", 10.0, 1), (2, None, None, 1), (3, "Ø", 20.0, 1),
                                (4, "x", None, 2), (5, "CJK 中文", 5.0, None)],
                               "empno BIGINT, ename STRING, salary DOUBLE, deptno INT")
    df.createOrReplaceTempView("staff_small")
    got = {r.deptno: r.avg_sal for r in staff.avg_salary_by_dept(spark, "staff_small").collect()}
    assert got == {1: 15.0, 2: None, None: 5.0}
    low = {r.empno: r.ename_lower for r in staff.lower_names_sql(spark, "staff_small").collect()}
    assert low == {1: "émile", 2: None, 3: "ø", 4: "x", 5: "cjk 中文"}
    assert sorted(map(tuple, staff.lower_names_df(df).collect())) == sorted(low.items())


def test_reshape_removes_every_copy_and_put_overwrites(spark):
    li = spark.createDataFrame([(1, 0, 3.0), (1, 1, 3.0), (1, 2, 7.0), (1, 3, None)],
                               "l_orderkey BIGINT, l_linenumber INT, l_quantity DOUBLE")
    r = arrays.quantity_reshape(arrays.quantity_stats(li)).first()
    assert r.without_head == [7.0] and r.tail == [3.0, 7.0] and r.inserted == [3.0, -1.0, 3.0, 7.0]
    m = arrays.map_edit(arrays.line_quantity_pairs(li)).first()
    assert m.with_put == {0: 0.0, 1: 3.0, 2: 7.0, 3: None}
    assert m.keys == [0, 1, 2, 3] and m.qty_line1 == 3.0 and m.large == {}


def test_array_column_helpers(spark):
    from quarry.functions.arrays import array_reshape, array_summary, map_get_or, map_put
    df = spark.createDataFrame([([9, 3, None, 4, 1, 2, 6, 8, 7, 5],)], "a ARRAY<INT>")
    s = df.select(array_summary(F.col("a")).alias("s")).first().s
    assert s.sorted == list(range(1, 10)) and s.evens_x10 == [40, 20, 60, 80]
    assert (s.total, s.min, s.max) == (45.0, 1, 9)
    r = df.select(array_reshape(F.array_sort(F.filter("a", lambda x: x.isNotNull())), 0, 100, -1)
                  .alias("r")).first().r
    assert r.head == 1 and r.with_ends[0] == 0 and r.with_ends[-1] == 100
    assert r.inserted[:3] == [1, -1, 2] and r.text == "1,2,3,4,5,6,7,8,9"
    m = spark.createDataFrame([({1: 2.0, 0: 5.0},)], "m MAP<INT, DOUBLE>").select(
        map_put(F.col("m"), 0, 0.0).alias("p"), map_get_or(F.col("m"), 3, -1.0).alias("g")).first()
    assert m.p == {1: 2.0, 0: 0.0} and m.g == -1.0


def test_reimporting_the_same_lines_only_renews_versions(spark):
    # Made-up import lines: a repeated line, a key given two names, a short line.
    lines_df = spark.createDataFrame([("0001,Ann,30",), ("0001,Ann,30",), ("0002,Bo,41",),
                                      ("0002,Bob,41",), ("0003,Cy",)], "line STRING")
    first = C.current_cells(C.stamp(C.import_lines(lines_df), 100))
    table = C.put_cells(C.empty_cells(spark), C.stamp(C.import_lines(lines_df), 100))
    rerun = C.put_cells(table, C.stamp(C.import_lines(lines_df), 200))
    rows = sorted((r.row_key, r.qualifier, bytes(r.value), r.version) for r in rerun.collect())
    assert rows == sorted((r.row_key, r.qualifier, bytes(r.value), 200) for r in first.collect())
    assert ("0002", "name", b"Bob", 200) in rows and len(rows) == 4
