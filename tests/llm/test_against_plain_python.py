"""Whole results of the text operators against plain Python, over random texts made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import personal_data, quality_rules, sharding, simhash, winnowing

PIECES = ["the", "The", "quay", "a", "É", "東京", "#", "*$", "<b>", "|", "x.y_z@mail.example.org", "@", "10.0.0.255", "300.1.1.1", "1.2.3",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946 0958", "+1", "12", ".", "-", "7"]
SPACES = [" ", " ", " ", "\n", "\n", "\t", "  ", "", " ", "\x1c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = [None, "", "\n", "one", "a b a b a b a"]
    for _ in range(400):
        pieces = rng.sample(PIECES, rng.randint(1, 8))
        made.append("".join(rng.choice(pieces) + rng.choice(SPACES) for _ in range(rng.randint(1, 90))))
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_quality_counts(docs, texts):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))


def test_fingerprint_bits(docs, texts):
    from xxhash import xxh64_intdigest

    found = {r["doc_id"]: r["fingerprint"] % 2**64 for r in simhash.fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert found[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def test_personal_data_by_form(docs, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15)}
    found = {r["doc_id"]: r["known"] for r in personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.spans_text(F.col("entities")).alias("known")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (form, valid)) in enumerate(kinds.items())
                 for m in re.finditer(form, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert found[i] == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        seen.update(kind for _, _, kind, _ in spans)
    assert seen == set(kinds)


@pytest.mark.parametrize("buckets", [1, 7])
def test_edited_texts_end_like_the_next_document_begins(docs, texts, buckets):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("kept", winnowing.winnow(F.col("text")))
    found = {r["doc_id"]: r for r in winnowing.edited_texts(rows, buckets).collect()}
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""  # ids descend; after the first text comes the last
        third = len(own) // 3
        assert (found[i]["edited"], found[i]["next_text"]) == (own[:len(own) - third] + after[:third], after)


def test_shards_are_numbered_without_gaps(docs, texts):
    fleet = sharding.even_fleet(5)
    rows = sharding.shard_documents(docs, fleet).withColumn(
        "grown", sharding.shard_of(sharding.place(F.col("doc_id"), sharding.with_new_region(fleet)))).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for shard in range(5):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert all(r["grown"] in (r["shard"], 5) for r in rows) and any(r["grown"] == 5 for r in rows)
