from __future__ import annotations

import hashlib
import random

from flightlegs.llm import exact_dedup as D


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(lowered(text), []).append(key)
    return sorted((key, max(g), len(g), key == max(g), hashlib.sha256(lowered(text).encode()).hexdigest())
                  for key, text in rows for g in [groups[lowered(text)]])


def test_groups_match_brute_force_on_odd_rows(spark):
    texts = [None, "", "A b", "a B", "a  b", "É", "é", "x" * 300_000, "X" * 300_000, "a b ", "\0", "ß", "SS"]
    rows = [(i, random.Random(i).choice(texts)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, digest string, keep_id int").repartition(5)
    assert sorted(map(tuple, D.duplicate_groups(docs).collect())) == expected(rows)
    left = D.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(e[0] for e in expected(rows) if e[3])


def test_rows_without_an_id_yield_to_others(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (3, "B"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in D.duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 2, True)] * 2 + [(None, 3, 2, False), (3, 3, 2, True),
                                                                         (None, None, 1, True)], key=str)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (2, "A"), (2, "b"), (3, "b"), (None, "c"), (None, "C"), (None, "b"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = D.drop_duplicates(docs.union(docs).repartition(3)).collect()
    assert sorted(((r.doc_id, lowered(r.text)) for r in left), key=str) == [(2, "a"), (3, "b"), (4, ""), (None, "c")]


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", 7), (2, "A", 6, "y", 8)],
                                 "doc_id long, text string, _id int, digest string, row int")
    assert [tuple(r) for r in D.drop_duplicates(docs).collect()] == [(2, "A", 6, "y", 8)]


def test_short_texts_fill_a_table_too():
    table = D.ContentTable()
    taken = [table.add(D.Record(bytes([i]) * 8, b"abc%d" % i, i, 1)) for i in range(100)]
    assert sum(taken) > 20_000 and table.add(D.Record(bytes(8), b"abc0", 0, 1)) == 0


def test_no_rows(spark):
    assert D.duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_buckets_spill_and_still_compare_whole_contents():
    rng = random.Random(3)
    contents = [bytes(rng.choices(b"ab", k=rng.randrange(1, 12))) for _ in range(3000)]
    # One digest for all contents: only the comparison tells them apart.
    for digest in (lambda c: b"same    ", lambda c: hashlib.sha256(c).digest()):
        records = [D.Record(digest(c), c, i, 1) for i, c in enumerate(contents)]
        got = {r.content: (r.keep, r.copies) for r in D.grace_groups(records, table_bytes=2000)}
        assert got == {c: (max(i for i, x in enumerate(contents) if x == c), contents.count(c)) for c in set(contents)}
