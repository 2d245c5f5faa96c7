"""Passage removal, fill-in-the-middle and resampling against plain Python, on rows made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from marquee.llm import fill_in_middle, passages, resampling

DOCS = "doc_id bigint, text string, starts int, score string, example string, passages string, _found_id string"
ALPHABET = ["a", "b", "Ab", "é", "東", " ", "\n", "  ", "\t", "1", ".", "İ", "\x1c"]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 5, "x", "y", "z", "w") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    """Random texts that share passages, with null, empty, blank, equal and very long ones."""
    rng = random.Random(3)
    shared = [" ".join(rng.choice("abcdef") * rng.randint(1, 3) for _ in range(n)) for n in (13, 14, 40)]
    texts = [None, "", " \n ", "a " * 40, "x" * 200_000, "w " * 30_000, "<P> is a mark"]
    for i in range(150):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(0, 60))]
        words.insert(rng.randint(0, len(words)), rng.choice(shared))
        texts.append(rng.choice([" ", "\n"]).join(words) if i % 10 else texts[-1])
    texts += ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_windows_of_earlier_documents_are_removed(spark, rows):
    first, n = {}, passages.WINDOW
    for i, text in rows:
        words = words_of(text)
        for k in range(len(words) - n + 1):
            window = tuple(words[k:k + n])
            first[window] = min(i, first.get(window, i))
    expected = {}
    for i, text in rows:
        words = words_of(text)
        gone = {k + j for k in range(len(words) - n + 1) if first[tuple(words[k:k + n])] < i for j in range(n)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    # Full, half full and almost empty sketches decide alike.
    for bits in (16, 18, 24):
        found = passages.remove_repeated_passages(table(spark, rows).repartition(5), bits=bits).collect()
        assert {r["doc_id"]: tuple(r["passages"]) for r in found} == expected and len(found) == len(rows)
    assert (found[0]["starts"], found[0]["score"], found[0]["_found_id"]) == (5, "x", "w")


def test_passages_of_documents_that_share_or_lack_an_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (3, text), (3, text), (3, "other " * 12), (4, f"and {text}")]
    kept = sorted((r["doc_id"] or 0, r["passages"]["kept"]) for r in passages.remove_repeated_passages(table(spark, rows)).collect())
    assert kept == [(0, text), (3, ""), (3, ""), (3, ("other " * 12).strip()), (4, "and")]


def test_sketches_never_count_too_low():
    import numpy as np

    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2)
    sketch = passages.Sketch(18)
    for part in np.array_split(np.concatenate([hashes, hashes[:500]]), 7):
        sketch.add(part)
    for row, key in enumerate(passages.ROW_KEYS):
        cells = (hashes * key) >> np.uint64(64 - 18)
        counts = np.bincount(cells.astype(np.int64), minlength=1 << 18) + np.bincount(
            cells[:500].astype(np.int64), minlength=1 << 18)
        assert (np.unpackbits(sketch.again[row], bitorder="little") == (counts > 1)).all()


def test_examples_are_cut_between_units_and_restore_the_text(spark, rows):
    made = fill_in_middle.fill_in_middle(table(spark, rows)).withColumn(
        "back", fill_in_middle.restored(fill_in_middle.F.col("example.output"), fill_in_middle.F.col("example.form"))).collect()
    forms = Counter()
    for r, (i, text) in zip(made, rows):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or "<P>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(r["example"]) == (len(units), form, output, *sizes) and r["back"] == text
        assert (r["doc_id"], r["starts"], r["passages"]) == (i, 5, "z")
        forms[form] += 1
    assert min(forms.values()) > 10 and len(forms) == 3


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_importance_matches_plain_counts(spark, rows):
    target = ["a bb ccc a bb", "Ab é 東 1", None, "jj iii h"]
    s, t = Counter(), Counter()
    for counts, texts in ((s, [text for _, text in rows]), (t, target)):
        for text in texts:
            counts.update(features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in range(10_000)]
    expected = []
    for i, text in rows:
        n, own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:len(able) // 4], 1)}
    docs, texts = table(spark, rows), spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.importance_ranks(docs.repartition(4), texts).collect()
    assert sorted(map(tuple, found)) == sorted((*r, rank.get(r[0])) for r in expected)
    drawn = resampling.resample(docs, texts)
    assert {r["doc_id"] for r in drawn.collect()} == set(rank) and drawn.columns == docs.columns


def test_empty_tables_and_rows_without_ids(spark):
    docs = table(spark, [(None, None), (None, "a b " * 30), (None, "a b " * 30), (1, "")])
    for some in (docs, docs.limit(0)):
        n = some.count()
        assert passages.remove_repeated_passages(some, bits=16).count() == n
        assert fill_in_middle.fill_in_middle(some).where("example.output is not null").count() == n
        assert resampling.importance_ranks(some, some).where("score is not null").count() == n
        assert resampling.resample(some, some.limit(0), 50).count() == (3 if n else 0)  # they share the null id
