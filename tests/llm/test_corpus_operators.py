"""Corpus operators on small rows made up for these tests, against plain Python."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (html_extraction, line_dedup, mixing, packing, personal_data, quality_model, quality_rules,
                         sharding, simhash, winnowing)

DOCS = "doc_id bigint, text string, lang string, source string, slot int, _order string"
PROSE = "one quiet morning the old harbour woke slowly while gulls argued over yesterday's bread near the stone pier"


def documents(spark, *texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 7, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and very long texts, and repeated rows."""
    rows = [(None, None, None, None, None, None), (1, "", "en", "s", 1, "x"), (2, " \n\t ", None, "s", 1, "x"),
            (3, PROSE * 3000, "en", None, 1, "x"), (4, PROSE, "en", "s", 1, "x"), (4, PROSE, "en", "s", 1, "x"),
            (5, "a" * 300_000, "en", "s", 1, "x"), (6, "\n".join([PROSE] * 5), "en", "s", 1, "x")]
    return spark.createDataFrame(rows, DOCS)


def counts(df):
    return df.count(), df.columns


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_operators_take_odd_rows_and_empty_tables(spark, odd):
    tokenizer = packing.default_tokenizer()
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, None)], "doc_id bigint, label int")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert counts(sharding.shard_documents(docs, sharding.even_fleet(3)))[0] == n
        assert packing.pack_pieces(packing.token_pieces(docs, tokenizer)).select("doc_id").count() >= n
        assert personal_data.find_personal_data(docs).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert quality_rules.judge(docs).count() == n
        assert quality_model.score_quality(docs, labels, F.lit(True)).where("score between 0 and 1").count() == n
        assert winnowing.edited_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
            "kept", winnowing.winnow(F.col("text"))), 3).count() == n
        for kept in (quality_rules.usable_documents(docs), line_dedup.without_repeated_lines(docs),
                     simhash.one_per_group(docs), mixing.mix(docs, 1.0, {}).select(*docs.columns)):
            assert counts(kept)[0] <= n and kept.columns == docs.columns


def test_repeated_lines_match_pairwise_comparison(spark):
    rng = np.random.default_rng(1)
    lines = []
    for _ in range(150):
        words = [str(w) for w in rng.choice(list("abc"), rng.integers(3, 9))]
        lines.append(" ".join(words))
    lines[30], lines[90] = "a", "a"
    docs = documents(spark, *["\n".join(lines[i:i + 3]) for i in range(0, 150, 3)])
    expected, seen = set(), []
    for i, line in enumerate(lines):
        words = line.split()
        if any(words == s or min(len(words), len(s)) >= line_dedup.LEAST_WORDS and near(words, s) for s in seen):
            expected.add((i // 3, i % 3))
        seen.append(words)
    found = line_dedup.repeated_lines(docs).join(line_dedup._with_document(docs), "_doc").select("doc_id", "line")
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_repeated_lines_in_scripts_without_spaces(spark):
    first, other = "港の朝は静かでカモメが鳴いていた", "山の夜は長く風が窓をたたいていた"
    docs = documents(spark, first, other, first, first.replace("朝", "昼"), "静かな朝", "静かな昼", "\n\n")
    kept = {r["doc_id"] for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept >= {0, 1, 4, 5} and not kept & {2, 3}


def test_one_word_apart_matches_plain_comparison(spark):
    rng = np.random.default_rng(4)
    pairs = [tuple([str(w) for w in rng.choice(list("ab"), rng.integers(0, 6))] for _ in "ab") for _ in range(400)]
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>").select(
        "a", "b", line_dedup.one_word_apart(F.col("a"), F.col("b")).alias("found")).collect()
    assert all(r["found"] == near(r["a"], r["b"]) for r in rows)


def test_lines_of_documents_that_share_an_id(spark):
    docs = spark.createDataFrame([(i, f"{PROSE} {w}") for i in (None, 1) for w in ("now", "then", "soon")],
                                 "doc_id bigint, text string")
    assert line_dedup.without_repeated_lines(docs).count() == 1


def test_shards_move_only_into_changed_subtrees(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    fleet = sharding.even_fleet(12)
    heavier = [s._replace(weight=3.0) if s.shard == 5 else s for s in fleet]
    rows = docs.select(*[sharding.place(F.col("doc_id"), f).alias(n) for n, f in
                         (("old", fleet), ("grown", sharding.with_new_region(fleet)), ("heavier", heavier))]).collect()
    assert {r["grown"] for r in rows if r["grown"] != r["old"]} == {"fleet/grown12/grown12/12"}
    moved = [r for r in rows if r["heavier"] != r["old"]]
    assert moved and all(r["heavier"].startswith("fleet/region0/") for r in moved)
    slots = defaultdict(list)
    for r in sharding.shard_documents(docs, fleet).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packed_pieces_restore_every_text(spark):
    from tokenizers import Tokenizer

    texts = ["", PROSE, PROSE * 90, "  two  spaces \n\n end ", "<|endoftext|> is one token<|endoftext|>", "naïve 東京 ½ test"]
    path = packing.default_tokenizer()
    rows = packing.pack_pieces(packing.token_pieces(documents(spark, *texts), path)).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= packing.WINDOW


def test_packing_plan_uses_each_piece_once_with_little_padding():
    histogram = np.zeros(257, np.int64)
    np.add.at(histogram, np.random.default_rng(2).integers(1, 257, 20_000), 1)
    used = np.zeros_like(histogram)
    room = 0
    for lengths, n in packing.packing_plan(histogram, 256):
        assert sum(lengths) <= 256
        room += 256 * n
        for a in lengths:
            used[a] += n
    assert (used == histogram).all()
    assert room < 1.01 * (histogram * np.arange(257)).sum()


def test_personal_data_forms_and_contexts(spark):
    # Invented contacts.
    seeds = [f"please call desk on +1 (555) 010-{i:04d} today" for i in range(20)]
    docs = documents(spark, *seeds, "please call desk on 0555-010-99 today", "we sold 0555-010-98 crates",
                     "a@b.c_d@e.fr 999.1.1.1 1.2.3.4.5.6.7.8 é 4111 1111 1111 1111 x@y.zz")
    rows = {r["doc_id"]: r for r in docs.transform(personal_data.find_personal_data).select(
        "doc_id", personal_data.spans_text(F.col("entities")).alias("known"),
        personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert rows[0]["known"] == rows[0]["spans"] == "phone:20:37"
    assert rows[20]["known"] == "" and rows[20]["spans"] == "phone:20:31"
    assert rows[21]["spans"] == ""
    assert rows[22]["known"] == "email:0:5,email:5:12,ip:23:30,ip:31:38,card:41:60,email:61:67"


def test_found_identifiers_lead_to_new_contexts(spark):
    # Invented contacts: "desk on" introduces phones by form, "reach me" only numbers that follow "desk on" elsewhere.
    numbers = [f"(555) 010-{i:04d}" for i in range(8)]
    docs = documents(spark, *[f"call the desk on +1 555 019 {i:04d} today" for i in range(100)],
                     *[f"call the desk on {n} today" for n in numbers],
                     *[f"or reach me {n.replace('(', '').replace(')', '')} at night" for n in numbers],
                     "or reach me 555 123 4567 at night", "we shipped 555 123 4567 crates", "reach 555 123 4567")
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert all(spans[i] == "phone:17:31" for i in range(100, 108))
    assert all(spans[i] == "phone:12:24" for i in range(108, 117))
    assert spans[117] == spans[118] == ""
    once = personal_data.find_personal_data(docs, personal_data.Search(rounds=1))
    assert once.where("doc_id = 116 and size(spans) > 0").count() == 0


def test_mix_meets_weights_and_passes_shortages_to_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "1", 1000), ("b", "x", "1", 50)],
                                   "domain string, lang string, source string, tokens bigint")
    found = {tuple(r)[:3]: r["budget"] for r in mixing.leaf_budgets(leaves, 1000, {"a/x": 3.0}, 1).collect()}
    assert found == pytest.approx({("a", "x", "1"): 100, ("a", "x", "2"): 612.5, ("a", "y", "1"): 237.5, ("b", "x", "1"): 50})


def test_mixed_sources_keep_every_document(spark):
    docs = documents(spark, *[f"{PROSE} {i}" for i in range(40)], source="large").unionByName(
        documents(spark, *[f"{PROSE} {i}" for i in range(100, 110)], source="small"))
    rows = corpus_pipeline.source_mix(spark, docs, "").groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("text").alias("texts")).collect()
    assert {tuple(r) for r in rows} == {("large", 40, 40), ("small", 40, 10)}


def test_full_epoch_budget_is_the_least_that_fills_every_leaf(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "1", 900), ("b", "x", "1", 50)],
                                   "domain string, lang string, source string, tokens bigint")
    weights = {"a/x": 3.0, "b": 0.5}
    least = mixing.full_epoch_budget(leaves, weights, 4)

    def shortest(budget):
        return min(r["budget"] / r["tokens"] for r in mixing.leaf_budgets(leaves, budget, weights, 4).collect())

    assert shortest(least) == pytest.approx(1) and shortest(0.99 * least) < 0.995


def test_simhash_groups_match_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 60)]
    for base in list(prints):
        for _ in range(5):
            prints.append(prints[-1] if rng.random() < 0.1 else base ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), False)))
    distinct = sorted(set(prints))
    pairs = simhash.links(spark.createDataFrame([(p,) for p in distinct], "fingerprint bigint")).collect()

    def groups(links):
        root = {p: p for p in distinct}

        def find(a):
            while root[a] != a:
                a = root[a]
            return a
        for a, b in links:
            root[find(a)] = find(b)
        found = defaultdict(set)
        for p in distinct:
            found[find(p)].add(p)
        return {frozenset(g) for g in found.values()}

    close = [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= simhash.MAX_BITS]
    assert groups(pairs) == groups(close)


def test_one_document_of_each_group_stays(spark):
    other = " ".join(reversed(PROSE.split()))
    rows = [(1, PROSE), (1, other), (2, PROSE), (None, other), (None, "a third text"), (None, "a third text"), (3, "")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, PROSE), (1, other), (None, "a third text"), (3, "")} and len(kept) == 4


def test_quality_rules_strip_lines_of_one_host_only(spark):
    def text(i):
        return " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{k}x" .translate(str.maketrans("0123456789", "klmnopqrst"))
                        for k in range(60)) + "\nAll rights reserved by us"

    docs = documents(spark, *map(text, range(150)), source="a").unionByName(
        documents(spark, *([text(400)] * 150), source="b"))
    kept = quality_rules.usable_documents(docs).groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("text").contains("rights").cast("int")).alias("with_line")).collect()
    assert {tuple(r) for r in kept} == {("a", 150, 0), ("b", 150, 150)}


def test_boilerplate_counts_different_documents(spark):
    rng = np.random.default_rng(5)
    notices = ["this long notice stands under every page of the host", "and this other notice stands there too"]

    def body():
        return [f"{''.join(rng.choice(list('abcdefghij'), 7))}" for _ in range(300)]

    def page(words):
        return "\n".join([" ".join(words[i:i + 5]) for i in range(0, 300, 5)] + notices)

    first, copied = body(), body()
    close = [" ".join(first[:i] + ["changed"] + first[i + 1:]) + "\n" + PROSE for i in range(150)]
    docs = documents(spark, *[page(body()) for _ in range(120)], *[page(copied)] * 300, source="a").unionByName(
        documents(spark, *close, source="b"))
    rows = quality_rules.usable_documents(docs).select("source", "text").collect()
    assert len(rows) == 120 + 300 + 150
    assert all((PROSE in r["text"]) if r["source"] == "b" else not any(n in r["text"] for n in notices) for r in rows)


def test_quality_scores_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_model.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_winnowing_finds_shared_passages(spark):
    words = re.findall(r"\w+", PROSE)
    a = " ".join([f"left{i}" for i in range(60)] + words + [f"more{i}" for i in range(9)])
    b = " ".join([f"right{i}" for i in range(33)] + words + [f"other{i}" for i in range(70)])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        winnowing.likeness(winnowing.winnow(F.col("a")), winnowing.winnow(F.col("b"))).alias("ab"),
        winnowing.likeness(winnowing.winnow(F.col("a")), winnowing.winnow(F.col("a"))).alias("aa")).first()
    assert 0 < row["ab"] < 1 and row["aa"] == 1


@pytest.mark.parametrize("html, expected", [
    (f"<nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>{PROSE}<br>x<p>End</article><footer>c</footer>",
     f"T & U\n{PROSE} x\nEnd"),
    (f"<div class='sidebar'>{PROSE}</div><div><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><div id=comments>{PROSE}</div>",
     f"{PROSE}\nShort.\n{PROSE}"),
    (f"<html><head><meta charset=utf-8><title>T</title><body><article><p>{PROSE}</article>", PROSE),
    (f"<head><title>T</title><p>{PROSE}</p><p>{PROSE}</p>", f"{PROSE}\n{PROSE}"),
    (f"<main><div class=header><p>{PROSE}</p></div><p>{PROSE}</p><div class=comments><p>{PROSE} {PROSE} {PROSE}</p></div></main>",
     f"{PROSE}\n{PROSE}"),
    ("", ""), ("<script>var a='<p>';</script>", "")])
def test_main_text_of_pages(html, expected):
    assert html_extraction.main_text(html) == expected
