"""Plain-Python versions of the film jobs, used as independent checks.

They follow the rules row by row with Python's own ``json`` and ``re`` (whose
semantics define the free-text rules), on small inputs collected to the test
process. They share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WORDED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONTHS = ("January|February|March|April|May|June|July|August|September|"
          "October|November|December")
MONTH_NAMES = MONTHS.split("|")
D1 = rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}"
D2 = r"\d{4}.[01]\d.[123]\d"
D3 = rf"(?:{MONTHS})\s\d{{4}}"
D4 = r"\d{4}"
ALT = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
       "Hepburn", "Japanese", "Literally", "Mandarin", "McCune-Reischauer", "Original title",
       "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional",
       "Yiddish"]
RULES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"],
    "Release date": ["Released", "Release Date", "Original release"],
    "Composer(s)": ["Theme music composer", "Music by"],
    "Producer(s)": ["Producer", "Produced by"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies "],
    "Country": ["Country of origin"],
    "Director": ["Directed by"],
    "Distributor": ["Distributed by"],
    "Editor(s)": ["Edited by"],
    "Running time": ["Length"],
}
LISTS = {"Country": "country", "Distributor": "distributor", "Producer(s)": "producers",
         "Director": "director", "Starring": "starring", "Cinematography": "cinematography",
         "Editor(s)": "editors", "Writer(s)": "writers", "Composer(s)": "composers",
         "Based on": "based_on", "Language": "language"}
MISSING = object()


def compact(v):
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def joined(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join(x if isinstance(x, str) else compact(x) for x in v)
    return None


SCALES = {"m": 1e6, "b": 1e9, "": 1.0}


def money(text, cite=False):
    text = re.sub(r"\$.*[-—–](?![a-z])", "$", text or "")
    if cite:
        text = re.sub(r"\[\d+\]\s*", "", text)
    found = re.search(f"{WORDED}|{GROUPED}", text, re.IGNORECASE)
    number, scale = re.match(r"\$\s*([\d.,]+)\s*([mb]?)", found[0], re.IGNORECASE).groups() if found else ("", "")
    try:
        return float(number.replace(",", "")) * SCALES[scale.lower()]
    except ValueError:
        return None


def release_date(text):
    if text is None:
        return None
    m = re.search(f"({D1}|{D2}|{D3}|{D4})", text)
    if not m:
        return None
    s = m.group(1)
    try:
        if re.fullmatch(D1, s):
            name = re.match(MONTHS, s).group(0)
            nums = re.findall(r"\d+", s)
            return dt.date(int(nums[1]), MONTH_NAMES.index(name) + 1, int(nums[0]))
        if re.fullmatch(D2, s):
            return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if re.fullmatch(D3, s):
            name = re.match(MONTHS, s).group(0)
            return dt.date(int(re.findall(r"\d+", s)[0]), MONTH_NAMES.index(name) + 1, 1)
        return dt.date(int(s), 1, 1)
    except ValueError:
        return None


def minutes(text):
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    if not m:
        return 0.0
    h, mm, n = (float(g) if g else 0.0 for g in m.groups())
    return n if n != 0 else h * 60 + mm


def film_id(d):
    link = d.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt\d{7}", link)
    return m.group(0) if m else None


def parse(payload):
    try:
        d = json.loads(payload)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def eligible(d):
    return (d is not None and ("Director" in d or "Directed by" in d)
            and "imdb_link" in d and "No. of episodes" not in d)


def resolve(d, field):
    for key in RULES.get(field, []) + [field]:
        if key in d:
            return d[key]
    return MISSING


def as_list(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return [v]
    if isinstance(v, list):
        return [x if isinstance(x, str) or x is None else compact(x) for x in v]
    return [compact(v)]


def first_per_film(records):
    """records: [(rec_ord, payload)] -> {imdb_id: (rec_ord, dict, group_size)}"""
    out = {}
    for rec_ord, payload in sorted(records):
        d = parse(payload)
        if not eligible(d):
            continue
        key = film_id(d)
        if key in out:
            r, dd, n = out[key]
            out[key] = (r, dd, n + 1)
        else:
            out[key] = (rec_ord, d, 1)
    return out


def clean_records(records):
    firsts = first_per_film(records)
    rows = len(firsts)
    keys = ["url", "imdb_link", "title", "Box office", "Budget", "Release date",
            "Running time"] + list(LISTS)
    sparse = set()
    for k in keys:
        nulls = sum(1 for _, d, _ in firsts.values() if resolve(d, k) in (MISSING, None))
        if not nulls < rows * 0.9:
            sparse.add(k)

    def val(d, k):
        return MISSING if k in sparse else resolve(d, k)

    out = {}
    for key, (rec_ord, d, _) in firsts.items():
        row = {"imdb_id": key, "rec_ord": rec_ord}
        for k in ["url", "imdb_link", "title"]:
            v = val(d, k)
            row[k] = v if isinstance(v, str) else None
        v = val(d, "Box office")
        row["box_office"] = None if v in (MISSING, None) else money(joined(v))
        v = val(d, "Budget")
        row["budget"] = None if v in (MISSING, None) else money(joined(v), cite=True)
        v = val(d, "Release date")
        row["release_date"] = None if v in (MISSING, None) else release_date(joined(v))
        v = val(d, "Running time")
        if v in (MISSING, None):
            row["running_time"] = None
        else:
            t = joined(v)
            row["running_time"] = 0.0 if t is None else minutes(t)
        for k, name in LISTS.items():
            row[name] = as_list(val(d, k))
        out[key] = row
    return out


DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decimal(t):
    return float(t) if t is not None and re.fullmatch(DEC, t) else None


def clean_catalog(rows):
    """rows: list of dicts of catalog text -> list of typed dicts."""
    out = []
    for r in rows:
        if r["adult"] != "False":
            continue
        c = dict(r)
        del c["adult"]
        ident = r["id"]
        c["kaggle_id"] = int(ident) if ident is not None and re.fullmatch(r"[+-]?[0-9]+", ident) else None
        del c["id"]
        for k in ["budget", "revenue", "runtime", "popularity", "vote_average"]:
            c[k] = decimal(r[k])
        vc = decimal(r["vote_count"])
        c["vote_count"] = int(vc) if vc is not None and vc == int(vc) else None
        d = r["release_date"]
        c["release_date"] = None
        if d is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
            try:
                c["release_date"] = dt.date(int(d[:4]), int(d[5:7]), int(d[8:10]))
            except ValueError:
                pass
        out.append(c)
    return out


def reconcile(records, catalog_rows):
    recs = clean_records(records)
    cat = clean_catalog(catalog_rows)
    out = []
    for c in cat:
        r = recs.get(c["imdb_id"], None) if (c["imdb_id"] in recs) else None
        if r is None:
            continue
        rw, ck = r["release_date"], c["release_date"]
        if rw is not None and ck is not None and rw > dt.date(1996, 1, 1) and ck < dt.date(1965, 1, 1):
            continue

        def fill(cv, rv):
            return rv if cv == 0 else cv

        out.append({
            "imdb_id": c["imdb_id"], "kaggle_id": c["kaggle_id"], "title": c["title"],
            "original_title": c["original_title"], "tagline": c["tagline"],
            "belongs_to_collection": c["belongs_to_collection"], "wikipedia_url": r["url"],
            "imdb_link": r["imdb_link"], "runtime": fill(c["runtime"], r["running_time"]),
            "budget": fill(c["budget"], r["budget"]), "revenue": fill(c["revenue"], r["box_office"]),
            "release_date": c["release_date"], "popularity": c["popularity"],
            "vote_average": c["vote_average"], "vote_count": c["vote_count"],
            "genres": c["genres"], "original_language": c["original_language"],
            "overview": c["overview"], "spoken_languages": c["spoken_languages"],
            "country": r["country"], "production_companies": c["production_companies"],
            "production_countries": c["production_countries"], "distributor": r["distributor"],
            "producers": r["producers"], "director": r["director"], "starring": r["starring"],
            "cinematography": r["cinematography"], "editors": r["editors"],
            "writers": r["writers"], "composers": r["composers"], "based_on": r["based_on"],
        })
    return out


def literal_names(text, shape=list):
    import ast

    if text is None:
        return None
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(v, shape):
        return None
    items = v if isinstance(v, list) else [v]
    return [i["name"] for i in items if isinstance(i, dict) and isinstance(i.get("name"), str)]


def components(edges, nodes):
    """Union-find: node -> smallest node of its component; edges are
    (node, group) incidences."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_group = {}
    for n, g in edges:
        if g in first_in_group:
            a, b = find(n), find(first_in_group[g])
            if a != b:
                lo, hi = (a, b) if a < b else (b, a)
                parent[hi] = lo
        else:
            first_in_group[g] = n
    return {n: find(n) for n in nodes}
