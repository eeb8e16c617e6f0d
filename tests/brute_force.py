"""The catalogue rules written again in plain Python, row by row, as an independent check
of the Spark jobs on small tables."""

import datetime
import json
import math
import re
from collections import Counter, defaultdict

SPACE = " "


def trim(s):
    return None if s is None else s.strip(SPACE)


def read_finite(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\x0b\x0c")
    if not t or "_" in t or not re.fullmatch(r"[0-9eE+\-.]+", t):
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return None if math.isnan(v) or math.isinf(v) else v


def read_any(s):
    """Like read_finite, but NaN, Infinity and -Infinity read as those values."""
    if s is None:
        return None
    t = s.strip(" \t\n\r\x0b\x0c")
    if t in ("NaN", "Infinity", "+Infinity", "-Infinity"):
        return float(t)
    if not t or not re.fullmatch(r"[0-9eE+\-.]+", t):
        return None
    try:
        return float(t)
    except ValueError:
        return None


def year_of(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?", s.strip(" \t\n\r\x0b\x0c"))
    if not m:
        return None
    try:
        datetime.date(int(m[1]), int(m[2] or 1), int(m[3] or 1))
    except ValueError:
        return None
    return int(m[1])


def _to_json(text):
    """Rewrite single-quoted strings as double-quoted ones; other text is kept."""
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch in "'\"":
            j, buf = i + 1, []
            while j < len(text) and text[j] != ch:
                if text[j] == "\\" and j + 1 < len(text):
                    buf.append(text[j : j + 2])
                    j += 2
                    continue
                buf.append('\\"' if text[j] == '"' else text[j])
                j += 1
            if j >= len(text):
                raise ValueError("unterminated")
            out.append('"' + "".join(buf).replace("\\'", "'") + '"')
            i = j + 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def parse_list(text):
    """[(id, name)] or None."""
    if text is None:
        return None
    try:
        value = json.loads(_to_json(text), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return None
    items = []
    for v in value:
        i = v.get("id")
        i = i if isinstance(i, int) and not isinstance(i, bool) and -(2**31) <= i < 2**31 else None
        n = v.get("name")
        n = n if isinstance(n, str) or n is None else None
        items.append((i, n))
    return items


def names(text):
    items = parse_list(text)
    return None if items is None else tuple(n for _, n in items)


def title_key(title):
    if title is None:
        return None
    return trim(re.sub(r"\([^)]*\)", "", title).strip(SPACE).lower()).replace("ς", "σ")


def prepare_film(row):
    """A raw catalogue row (dict) to a prepared film tuple, or None when it is dropped."""
    title = trim(row["title"])
    if not title:
        return None
    if row["genres"] is None or row["production_companies"] is None:
        return None
    b, r = read_finite(row["budget"]), read_finite(row["revenue"])
    if b is None or r is None or b < 0 or r < 0 or (b == 0 and r == 0):
        return None
    ratio = None if b == 0 or r == 0 else b / r
    return (
        title, names(row["genres"]), names(row["production_companies"]), row["release_date"],
        b, r, row["vote_average"], title_key(title), year_of(row["release_date"]), ratio,
    )


FILM_FIELDS = ["title", "genres", "production_companies", "release_date", "budget", "revenue", "rating", "title_clean", "year", "ratio"]


def prepare_article(row):
    title = trim(row["title"])
    if title is not None:
        title = re.sub(r"^Wikipedia:[ \t\n\r\x0b\x0c]+", "", title)
    url = trim(row["url"])
    if url is None:
        url_type = None
    else:
        m = re.search(r"\(([^)]*)\)", url)
        url_type = m.group(1) if m else ""
    return (title, url, trim(row["abstract"]), title_key(title), url_type)


def _none_first(v):
    return (v is not None, v)


def score(url_type, year):
    if year is not None and url_type == f"{year}_film":
        return 2
    if url_type == "film":
        return 1
    return 0


def _pick_order(scored_article):
    s, a = scored_article
    return (-s, _none_first(a[1]), _none_first(a[2]))


def link(films, articles, drop_incomplete=True, dedup_input=False):
    """films: prepared tuples; articles: prepared tuples. Returns {identity: (url, abstract)}."""
    by_key = defaultdict(list)
    for a in articles:
        if a[1] is not None:
            by_key[a[3]].append(a)
    copies = Counter(f for f in films if not drop_incomplete or all(v is not None for v in f))
    picks = {}
    for film, c in copies.items():
        if dedup_input:
            c = 1
        cands = by_key.get(film[7], []) if film[7] is not None else []
        n = c * len(cands)
        year = film[8]
        if n == 0:
            continue
        scored = [(score(a[4], year), a) for a in cands]
        if n > 1:
            best = max(s for s, _ in scored)
            if best <= 0:
                continue
            scored = [(s, a) for s, a in scored if s == best]
        key = _pick_order
        s, a = min(scored, key=key)
        ident = (film[0], film[4], film[8], film[5], film[6], film[9], film[1], film[2])
        cur = picks.get(ident)
        cand = (-s, a[1], a[2])
        if cur is None or (cand[0], _none_first(cand[1]), _none_first(cand[2])) < (cur[0], _none_first(cur[1]), _none_first(cur[2])):
            picks[ident] = cand
    return {k: (v[1], v[2]) for k, v in picks.items()}


def list_report(rows):
    """rows: (list, budget, revenue). Returns {element: (sum_budget, sum_revenue, ratio)}."""
    sums = defaultdict(lambda: [0.0, 0.0])
    for lst, b, r in rows:
        for e in lst or ():
            sums[e][0] += b
            sums[e][1] += r
    return {k: (b, r, None if r == 0 else b / r) for k, (b, r) in sums.items()}
