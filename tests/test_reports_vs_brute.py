"""Reports, audits and graph jobs against plain-Python versions."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

import brute
from marquee.plans import audits, graphs, jobs, ratings, reports

ROLES = ["director", "producers", "starring", "writers", "composers", "cinematography", "editors"]
STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def _load(base_dir):
    recs = [(r["rec_ord"], r["payload"])
            for r in pq.read_table(f"{base_dir}/film_records.parquet").to_pylist()]
    cat = pq.read_table(f"{base_dir}/film_catalog.parquet").to_pylist()
    rat = pq.read_table(f"{base_dir}/film_ratings.parquet").to_pylist()
    return recs, cat, rat


def _approx(v):
    return None if v is None else round(v, 6)


def test_movie_reports(spark, base_dir):
    recs, cat, rat = _load(base_dir)
    movies = brute.reconcile(recs, cat)

    years = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for m in movies:
        y = m["release_date"].year if m["release_date"] else None
        a = years[y]
        a[0] += 1
        if m["budget"] is not None and m["budget"] > 0:
            a[1] += 1
            a[2] += m["budget"]
        if m["revenue"] is not None:
            a[3] += m["revenue"]
    want = {y: (a[0], a[1], _approx(a[2] / a[1]) if a[1] else None, _approx(a[3]))
            for y, a in years.items()}
    got = {r[0]: (r[1], r[2], _approx(r[3]), _approx(r[4]))
           for r in reports.films_per_release_year(spark, base_dir).collect()}
    assert got == want

    credits = defaultdict(set)
    for m in movies:
        for role in ROLES:
            for name in set(m[role] or []):
                if name is not None:
                    credits[(name, role)]
                    if m["kaggle_id"] is not None:
                        credits[(name, role)].add(m["kaggle_id"])
    got = {(r[0], r[1]): r[2] for r in reports.credits_by_person(spark, base_dir).collect()}
    assert got == {k: len(v) for k, v in credits.items()}

    countries = defaultdict(lambda: [0, 0.0, 0.0])
    for m in movies:
        for c in set(m["country"] or []):
            if c is None:
                continue
            a = countries[c]
            a[0] += 1
            a[1] += m["budget"] or 0.0
            a[2] += m["revenue"] or 0.0
    got = {r[0]: (r[1], _approx(r[2]), _approx(r[3]))
           for r in reports.revenue_by_country(spark, base_dir).collect()}
    assert got == {c: (a[0], _approx(a[1]), _approx(a[2])) for c, a in countries.items()}

    counts = Counter((r["movieId"], r["rating"]) for r in rat
                     if r["movieId"] is not None and r["rating"] is not None
                     and r["userId"] is not None)
    directors = defaultdict(lambda: [set(), 0.0, [], 0])
    for m in movies:
        votes = 0 if m["kaggle_id"] is None else sum(counts.get((m["kaggle_id"], s), 0) for s in STARS)
        for d in set(m["director"] or []):
            if d is None:
                continue
            a = directors[d]
            if m["kaggle_id"] is not None:
                a[0].add(m["kaggle_id"])
            a[1] += m["revenue"] or 0.0
            if m["runtime"] is not None:
                a[2].append(m["runtime"])
            a[3] += votes
    want = {d: (len(a[0]), _approx(a[1]), _approx(sum(a[2]) / len(a[2])) if a[2] else None, a[3])
            for d, a in directors.items()}
    got = {r[0]: (r[1], _approx(r[2]), _approx(r[3]), r[4])
           for r in reports.director_summary(spark, base_dir).collect()}
    assert got == want


def test_pair_reports(spark, base_dir):
    recs, cat, _ = _load(base_dir)
    r_clean = brute.clean_records(recs)
    c_clean = brute.clean_catalog(cat)
    pairs = [(r_clean[c["imdb_id"]], c) for c in c_clean if c["imdb_id"] in r_clean]

    def implausible(r, c):
        return (r["release_date"] is not None and c["release_date"] is not None
                and r["release_date"] > dt.date(1996, 1, 1) and c["release_date"] < dt.date(1965, 1, 1))

    want = Counter((c["imdb_id"], r["rec_ord"], c["kaggle_id"], r["title"], c["title"],
                    r["release_date"], c["release_date"]) for r, c in pairs if implausible(r, c))
    assert Counter(tuple(x) for x in reports.implausible_pairs(spark, base_dir).collect()) == want

    kept = [(r, c) for r, c in pairs if not implausible(r, c)]
    figures = [("runtime", "runtime", "running_time"), ("budget", "budget", "budget"),
               ("revenue", "revenue", "box_office")]
    want = Counter()
    conflicts = Counter()
    for r, c in kept:
        for name, ck, rk in figures:
            if c[ck] == 0:
                want[(c["imdb_id"], c["kaggle_id"], name, r[rk])] += 1
            if c[ck] is not None and r[rk] is not None and c[ck] != 0 and c[ck] != r[rk]:
                conflicts[(c["imdb_id"], c["kaggle_id"], name, c[ck], r[rk],
                           _approx(r[rk] / c[ck]))] += 1
    assert Counter(tuple(x) for x in reports.zero_fill_report(spark, base_dir).collect()) == want
    got = Counter((a, b, c, d, e, _approx(f))
                  for a, b, c, d, e, f in reports.source_conflicts(spark, base_dir).collect())
    assert got == conflicts

    video = Counter(c["video"] for _, c in kept)
    assert {r[0]: r[1] for r in reports.video_value_counts(spark, base_dir).collect()} == dict(video)

    langs = Counter()
    firsts = brute.first_per_film(recs)
    for r, c in kept:
        d = firsts[r["imdb_id"]][1]
        v = d.get("Language")
        if v is None:
            langs[(None, None)] += 1
        else:
            langs[(v if isinstance(v, str) else brute.compact(v), isinstance(v, list))] += 1
    got = {(r[0], r[1]): r[2] for r in reports.language_value_counts(spark, base_dir).collect()}
    assert got == dict(langs)

    matched = {c["imdb_id"] for c in c_clean}
    unmatched = {k for k in r_clean if k not in matched}
    got = {r[0] for r in audits.unmatched_film_records(spark, base_dir).collect()}
    assert got == unmatched

    cov = audits.match_coverage_report(spark, base_dir).first().asDict()
    rec_ids = set(r_clean)
    assert cov == {
        "records": len(recs),
        "eligible": sum(1 for _, p in recs if brute.eligible(brute.parse(p))),
        "films": len(r_clean), "catalog_rows": len(cat), "catalog_kept": len(c_clean),
        "pairs": len(pairs), "null_id_pairs": sum(1 for r, _ in pairs if r["imdb_id"] is None),
        "implausible": sum(1 for r, c in pairs if implausible(r, c)), "movies": len(kept),
        "films_unmatched": len(unmatched),
        "catalog_unmatched": sum(1 for c in c_clean if c["imdb_id"] not in rec_ids),
    }


def test_catalog_reports(spark, base_dir):
    _, cat, rat = _load(base_dir)
    clean = brute.clean_catalog(cat)

    def per_name(col):
        out = defaultdict(set)
        for c in clean:
            for n in brute.literal_names(c[col]) or []:
                out[n]
                if c["kaggle_id"] is not None:
                    out[n].add(c["kaggle_id"])
        return out

    genres = per_name("genres")
    assert {r[0]: r[1] for r in reports.genre_film_counts(spark, base_dir).collect()} == {
        k: len(v) for k, v in genres.items()}
    companies = per_name("production_companies")
    assert {r[0]: r[1] for r in reports.company_film_counts(spark, base_dir).collect()} == {
        k: len(v) for k, v in companies.items()}
    coll = defaultdict(lambda: [set(), None])
    for c in clean:
        for n in brute.literal_names(c["belongs_to_collection"], dict) or []:
            a = coll[n]
            if c["kaggle_id"] is not None:
                a[0].add(c["kaggle_id"])
            if c["release_date"] is not None and (a[1] is None or c["release_date"] < a[1]):
                a[1] = c["release_date"]
    assert {r[0]: (r[1], r[2]) for r in reports.collection_summary(spark, base_dir).collect()} == {
        k: (len(a[0]), a[1]) for k, a in coll.items()}

    rated = [r for r in rat if r["movieId"] is not None and r["rating"] is not None]
    film_genres = defaultdict(set)
    for c in clean:
        if c["kaggle_id"] is not None:
            for n in brute.literal_names(c["genres"]) or []:
                film_genres[c["kaggle_id"]].add(n)
    acc = defaultdict(lambda: [set(), 0, 0.0])
    for r in rated:
        for g in film_genres.get(r["movieId"], ()):
            a = acc[g]
            a[0].add(r["movieId"])
            a[1] += 1
            a[2] += r["rating"]
    got = {r[0]: (r[1], r[2], _approx(r[3])) for r in reports.mean_rating_by_genre(spark, base_dir).collect()}
    assert got == {g: (len(a[0]), a[1], _approx(a[2] / a[1])) for g, a in acc.items()}

    decades = defaultdict(set)
    for c in clean:
        if c["kaggle_id"] is not None and c["release_date"] is not None:
            decades[c["kaggle_id"]].add(c["release_date"].year // 10 * 10)
    acc = defaultdict(lambda: [set(), 0, 0.0])
    for r in rated:
        for d in decades.get(r["movieId"], ()):
            a = acc[d]
            a[0].add(r["movieId"])
            a[1] += 1
            a[2] += r["rating"]
    got = {r[0]: (r[1], r[2], _approx(r[3]))
           for r in reports.mean_rating_by_release_decade(spark, base_dir).collect()}
    assert got == {d: (len(a[0]), a[1], _approx(a[2] / a[1])) for d, a in acc.items()}

    ids = {c["kaggle_id"] for c in clean if c["kaggle_id"] is not None}
    titles = defaultdict(list)
    for c in clean:
        if c["kaggle_id"] is not None and c["title"] is not None:
            titles[c["kaggle_id"]].append(c["title"])
    summ = defaultdict(lambda: [0, 0.0])
    for r in rated:
        summ[r["movieId"]][0] += 1
        summ[r["movieId"]][1] += r["rating"]
    cand = [(m, a[0], a[1] / a[0]) for m, a in summ.items() if a[0] >= 50 and m in ids]
    cand.sort(key=lambda x: (-x[2], -x[1], x[0]))
    want = [(i + 1, m, min(titles[m]) if titles[m] else None, v, _approx(mean))
            for i, (m, v, mean) in enumerate(cand[:20])]
    got = [(r[0], r[1], r[2], r[3], _approx(r[4])) for r in reports.top_rated_films(spark, base_dir).collect()]
    assert sorted(got) == want

    dup = defaultdict(list)
    for c in clean:
        if c["imdb_id"] is not None:
            dup[c["imdb_id"]].append(c)
    want = {}
    for k, rows in dup.items():
        if len(rows) >= 2:
            lines = {tuple(sorted(r.items())) for r in rows}
            want[k] = (len(rows), len({r["kaggle_id"] for r in rows if r["kaggle_id"] is not None}),
                       len(lines))
    got = {r[0]: (r[1], r[2], r[3]) for r in reports.duplicate_catalog_entries(spark, base_dir).collect()}
    assert got == want

    # Duplicate clusters by union-find.
    nodes = ids
    edges = [(c["kaggle_id"], c["imdb_id"]) for c in clean
             if c["kaggle_id"] is not None and c["imdb_id"] not in (None, "0")]
    comp = brute.components(edges, nodes)
    rows_per_id = Counter(c["kaggle_id"] for c in clean if c["kaggle_id"] is not None)
    by_comp = defaultdict(list)
    for n, cid in comp.items():
        by_comp[cid].append(n)
    want = {}
    for cid, members in by_comp.items():
        rows = sum(rows_per_id[m] for m in members)
        if rows >= 2:
            for m in members:
                want[m] = (cid, rows, len(members))
    got = {r[0]: (r[1], r[2], r[3]) for r in graphs.catalog_duplicate_clusters(spark, base_dir).collect()}
    assert got == want

    orphans = Counter(r["movieId"] for r in rat if r["movieId"] is not None and r["movieId"] not in ids)
    assert {r[0]: r[1] for r in ratings.orphan_ratings(spark, base_dir).collect()} == dict(orphans)


def test_credit_network(spark, base_dir):
    recs, cat, _ = _load(base_dir)
    movies = brute.reconcile(recs, cat)
    edges = []
    for i, m in enumerate(movies):
        for role in ROLES:
            for n in m[role] or []:
                if n is not None:
                    edges.append((n, i))
    nodes = {n for n, _ in edges}
    comp = brute.components(edges, nodes)
    sizes = Counter(comp.values())
    want = {n: (c, sizes[c]) for n, c in comp.items()}
    got = {r[0]: (r[1], r[2]) for r in graphs.credit_network_components(spark, base_dir).collect()}
    assert got == want


def test_record_audits(spark, base_dir):
    recs, _, _ = _load(base_dir)
    parsed = [(o, brute.parse(p), p) for o, p in recs]
    dups = defaultdict(list)
    for o, d, p in parsed:
        if brute.eligible(d) and brute.film_id(d) is not None:
            dups[brute.film_id(d)].append((o, p))
    want = {k: (len(v), len({p for _, p in v}), min(o for o, _ in v), max(o for o, _ in v))
            for k, v in dups.items() if len(v) >= 2}
    got = {r[0]: tuple(r[1:]) for r in audits.duplicate_film_records(spark, base_dir).collect()}
    assert got == want

    keys = Counter(k for _, d, _ in parsed if d is not None for k in d)
    norm = {k: " ".join(k.split()).lower() for k in keys}
    groups = Counter(norm.values())
    want = {k: (norm[k], keys[k]) for k in keys if groups[norm[k]] >= 2}
    got = {r[0]: (r[1], r[2]) for r in audits.record_key_variants(spark, base_dir).collect()}
    assert got == want

    n = len(recs)
    present, nulls = Counter(), Counter()
    for _, d, _ in parsed:
        if d is None:
            continue
        for k, v in d.items():
            present[k] += 1
            nulls[k] += v is None
    want = {k: (present[k], nulls[k], n - present[k] + nulls[k], n) for k in present}
    got = {r[0]: tuple(r[1:]) for r in jobs.film_record_null_profile(spark, base_dir).collect()}
    assert got == want

    money = {}
    for o, d, _ in parsed:
        if d is None:
            continue
        for field in ["Box office", "Budget"]:
            v = d.get(field)
            if v is None:
                continue
            t = brute.joined(v)
            if t is not None and field == "Budget":
                t = re.sub(r"\$.*[-—–](?![a-z])", "$", t)
            if t is None or (not re.search(brute.WORDED, t, flags=re.I)
                             and not re.search(brute.GROUPED, t, flags=re.I)):
                money[(o, field)] = t
    got = {(r[0], r[1]): r[2] for r in audits.money_parse_audit(spark, base_dir).collect()}
    assert got == money

    nontext = {}
    for o, d, _ in parsed:
        if d is None:
            continue
        for field in ["Box office", "Budget", "Release date", "Running time"]:
            v = d.get(field, brute.MISSING) if field in ("Box office", "Budget") else brute.resolve(d, field)
            if v is brute.MISSING or v is None or isinstance(v, str):
                continue
            kind = ("list" if isinstance(v, list) else "boolean" if isinstance(v, bool) else
                    "object" if isinstance(v, dict) else "number")
            nontext[(o, field)] = (kind, brute.compact(v))
    got = {(r[0], r[1]): (r[2], r[3]) for r in audits.non_text_audit(spark, base_dir).collect()}
    assert got == nontext


def test_drop_sparse_record_fields(spark, base_dir):
    recs, _, _ = _load(base_dir)
    firsts = brute.first_per_film(recs)
    rows = len(firsts)
    fold = set(brute.ALT)
    sources = {k for srcs in brute.RULES.values() for k in srcs}
    present, nulls = Counter(), Counter()
    for key, (_, d, _) in firsts.items():
        fields = {}
        for k, v in d.items():
            if k in fold or k in sources or k in brute.RULES:
                continue
            fields[k] = v
        for field in brute.RULES:
            v = brute.resolve(d, field)
            if v is not brute.MISSING:
                fields[field] = v
        if any(k in fold for k in d):
            fields["alt_titles"] = {}
        for k, v in fields.items():
            present[k] += 1
            nulls[k] += v is None
    want = {k: (rows - present[k] + nulls[k], rows) for k in present}
    want["imdb_id"] = (1 if None in firsts else 0, rows)
    want = {k: (n, r, n < r * 0.9) for k, (n, r) in want.items()}
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.drop_sparse_record_fields(spark, base_dir).collect()}
    assert got == want


def test_match_unlinked_by_title_year(spark, base_dir):
    import unicodedata

    recs, cat, _ = _load(base_dir)

    def norm(t):
        return " ".join(unicodedata.normalize("NFC", t).split()).casefold()

    clean = brute.clean_catalog(cat)
    want = Counter()
    for o, p in recs:
        d = brute.parse(p)
        if d is None or not ("Director" in d or "Directed by" in d) or "No. of episodes" in d:
            continue
        if brute.film_id(d) is not None:
            continue
        title, year = d.get("title"), d.get("year")
        if not isinstance(title, str) or isinstance(year, bool) or not isinstance(year, (int, float)):
            continue
        for c in clean:
            if (c["title"] is not None and c["release_date"] is not None
                    and norm(c["title"]) == norm(title) and c["release_date"].year == year):
                want[(o, c["kaggle_id"], c["imdb_id"], c["title"])] += 1
    got = Counter(tuple(r) for r in audits.match_unlinked_by_title_year(spark, base_dir).collect())
    assert got == want


def test_title_mismatch_pairs(spark, base_dir):
    import unicodedata

    recs, cat, _ = _load(base_dir)

    def norm(t):
        return None if t is None else " ".join(unicodedata.normalize("NFC", t).split()).casefold()

    r_clean = brute.clean_records(recs)
    want = Counter()
    for c in brute.clean_catalog(cat):
        r = r_clean.get(c["imdb_id"]) if c["imdb_id"] in r_clean else None
        if r is None:
            continue
        rw, ck = r["release_date"], c["release_date"]
        if rw is not None and ck is not None and rw > dt.date(1996, 1, 1) and ck < dt.date(1965, 1, 1):
            continue
        a, b = norm(r["title"]), norm(c["title"])
        if a is None or b is None or a != b:
            want[(c["imdb_id"], r["rec_ord"], c["kaggle_id"], r["title"], c["title"], rw, ck)] += 1
    got = Counter(tuple(x) for x in reports.title_mismatch_pairs(spark, base_dir).collect())
    assert got == want


def test_figure_disagreement_summary(spark, base_dir):
    got = {r[0]: (r[1], r[2], r[3]) for r in reports.figure_disagreement_summary(spark, base_dir).collect()}
    recs, cat, _ = _load(base_dir)
    r_clean = brute.clean_records(recs)
    compared, ratios = Counter(), defaultdict(list)
    for c in brute.clean_catalog(cat):
        if c["imdb_id"] not in r_clean:
            continue
        r = r_clean[c["imdb_id"]]
        rw, ck = r["release_date"], c["release_date"]
        if rw is not None and ck is not None and rw > dt.date(1996, 1, 1) and ck < dt.date(1965, 1, 1):
            continue
        for name, ck_, rk in [("runtime", "runtime", "running_time"), ("budget", "budget", "budget"),
                              ("revenue", "revenue", "box_office")]:
            if c[ck_] is not None and r[rk] is not None and c[ck_] != 0:
                compared[name] += 1
                if c[ck_] != r[rk]:
                    ratios[name].append(r[rk] / c[ck_])
    assert set(got) == set(compared)
    for column, (n_compared, disagree, quartiles) in got.items():
        assert n_compared == compared[column]
        assert disagree == len(ratios[column])
        vals = sorted(ratios[column])
        n = len(vals)
        for q, v in zip([0.25, 0.5, 0.75], quartiles or []):
            assert v in vals
            below = sum(1 for x in vals if x <= v)
            assert below >= q * n - 0.001 * n - 1
            assert sum(1 for x in vals if x >= v) >= (1 - q) * n - 0.001 * n - 1
    assert set(ratios) <= set(got)
