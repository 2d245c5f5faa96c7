"""Field names and fixed rules of the film data model.

Values here must match the source data exactly (case, spaces and dots are
significant), so they are kept as plain text in one place.
"""

# Infobox keys that hold alternate titles: two general keys, ten languages and
# eight scripts or renderings. They are folded into one ``alt_titles`` map.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune-Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]

# Synonymous infobox keys, resolved onto a canonical field. Sources are listed
# strongest first; the canonical field's own key ranks below all of them. The
# first source key present wins, even when its value is JSON null.
SYNONYM_RULES = {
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

# A record describes a film when it has one of these director keys, has the
# link key, and has none of the episode keys.
DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
EPISODE_KEYS = ["No. of episodes"]

# Share of rows at or above which a record field is treated as empty.
SPARSE_NULL_SHARE = 0.9

# Record fields that become list columns of the cleaned records, with their
# published names, in published order.
RECORD_LIST_FIELDS = {
    "Country": "country",
    "Distributor": "distributor",
    "Producer(s)": "producers",
    "Director": "director",
    "Starring": "starring",
    "Cinematography": "cinematography",
    "Editor(s)": "editors",
    "Writer(s)": "writers",
    "Composer(s)": "composers",
    "Based on": "based_on",
    "Language": "language",
}

# Record fields kept as text.
RECORD_TEXT_FIELDS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}

# Record fields parsed into typed values.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
RELEASE_KEY = "Release date"
RUNTIME_KEY = "Running time"
LANGUAGE_KEY = "Language"

# Catalog columns, in file order; every cell is text.
CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
]

# Star values a rating may take, ascending, and the histogram column of each.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def star_column(value: float) -> str:
    """Histogram column name of a star value: 3.5 -> rating_3_5."""
    return "rating_" + f"{value:.1f}".replace(".", "_")


STAR_COLUMNS = [star_column(v) for v in STAR_VALUES]

# Published movies table: 31 columns in order.
MOVIES_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline",
    "belongs_to_collection", "wikipedia_url", "imdb_link",
    "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count",
    "genres", "original_language", "overview", "spoken_languages", "country",
    "production_companies", "production_countries", "distributor",
    "producers", "director", "starring", "cinematography", "editors",
    "writers", "composers", "based_on",
]

# Credit roles of the published table used for people indexes and networks.
CREDIT_ROLES = ["director", "producers", "starring", "writers", "composers",
                "cinematography", "editors"]

# Wrong-match rule: a record dated after the first date paired with a catalog
# film dated before the second is dropped.
IMPLAUSIBLE_RECORD_AFTER = "1996-01-01"
IMPLAUSIBLE_CATALOG_BEFORE = "1965-01-01"

# Catalog figures where a zero means "unknown" and the record value fills in:
# (published column, catalog column, record column).
ZERO_FILL_PAIRS = [
    ("runtime", "runtime", "running_time"),
    ("budget", "budget_kaggle", "budget_wiki"),
    ("revenue", "revenue", "box_office"),
]
