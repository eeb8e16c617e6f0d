"""Record linkage of prepared films to prepared articles by clean title key.

Rules. A film's candidates are the articles with a non-null URL and an equal
``title_clean``. Identical film rows form one film whose candidate count ``n`` is multiplied
by its copies. With ``n = 1`` the candidate is taken whatever its qualifier; with ``n > 1``
candidates score 2 for ``<year>_film``, 1 for ``film`` and 0 otherwise, and the best one is
taken if its score is positive; with ``n = 0`` the film does not link. Films equal in the
eight output columns give one row, whose article is the highest-scoring of their chosen
ones, then the smallest URL, then the smallest abstract (nulls first).

Two ways to compute it live here.

* The step operators (``candidate_join`` ... ``dedup_subset``) materialise film-article
  pairs and follow the rules one step at a time. They are the building blocks for callers
  who want the intermediate tables.
* ``link_records`` never materialises pairs. Articles are first reduced, with map-side
  partial aggregation, to one summary row per title key: the number of candidates, the
  smallest candidate, the smallest ``film`` candidate and, per year qualifier, the smallest
  ``<year>_film`` candidate. Each distinct film then meets exactly one summary row. A title
  key holding a large share of all articles therefore costs one summary row, not a
  film-by-article product. The join that remains is many-to-one; title keys holding a
  large share of the films are salted (``cinelink.operators.skew``), their films spread
  over buckets and their summary row repeated per bucket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.functions import expected_qualifier, match_score
from cinelink.functions.scoring import FILM_QUALIFIER
from cinelink.operators import skew
from cinelink.operators.films import complete_rows

# The eight columns that identify a linked film.
FILM_IDENTITY = ["title", "budget", "year", "revenue", "rating", "ratio", "genres", "production_companies"]
# Columns of a linked film.
LINKED_COLUMNS = FILM_IDENTITY + ["url", "abstract"]
ARTICLE_PAYLOAD = ["url", "abstract", "url_type"]
KEY = "title_clean"

# Year qualifiers that can ever score 2: a year of one to four digits, then _film.
_YEAR_QUALIFIER = r"^[0-9]{1,4}_film$"


def _film_columns(films: DataFrame) -> "list[str]":
    return [c for c in films.columns if c not in ARTICLE_PAYLOAD]


def _articles_with_url(articles: DataFrame) -> DataFrame:
    return articles.where(F.col("url").isNotNull()).select(KEY, *ARTICLE_PAYLOAD)


# ---------------------------------------------------------------- step operators


def candidate_join(
    films: DataFrame,
    articles: DataFrame,
    keep_unmatched: bool = True,
    partitions: "int | None" = None,
) -> DataFrame:
    """Every (film row, article row) pair with equal clean title, repeats multiplying.

    With ``keep_unmatched`` a film without any article gives one row with null article
    columns, as a left join would. It is planned as an inner join plus an anti join on
    the distinct keys, so the pair join is an inner join, whose skew can be split on
    either side.

    Title keys with more articles than an average shuffle partition are salted: their
    articles are spread over buckets of about that size and their films are repeated once
    per bucket (see ``cinelink.operators.skew``). Finding them runs one bounded aggregation.
    ``partitions`` replaces the session's number of shuffle partitions; 1 salts nothing."""
    cols = _film_columns(films)
    arts = articles.select(KEY, *ARTICLE_PAYLOAD)
    buckets = skew.hot_key_buckets(arts, KEY, partitions)
    pairs = skew.salted_join(films, arts, KEY, buckets).select(*cols, *ARTICLE_PAYLOAD)
    if not keep_unmatched:
        return pairs
    keys = arts.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    lonely = films.join(keys, KEY, "left_anti").select(
        *cols, *[F.lit(None).cast("string").alias(c) for c in ARTICLE_PAYLOAD]
    )
    return pairs.unionByName(lonely)


def candidate_count(pairs: DataFrame) -> DataFrame:
    """Per distinct film row (nulls grouped), ``count_urls``: its pairs with a non-null URL."""
    cols = _film_columns(pairs)
    return pairs.groupBy(*cols).agg(F.count("url").alias("count_urls"))


def split_by_cardinality(counts: DataFrame) -> DataFrame:
    """Route films with one candidate to 'single' and with several to 'multiple'; films
    with none go nowhere."""
    cols = [c for c in counts.columns if c != "count_urls"]
    route = F.when(F.col("count_urls") == 1, "single").when(F.col("count_urls") > 1, "multiple")
    return counts.select(*cols, route.alias("route")).where(F.col("route").isNotNull())


def whole_row_join(pairs: DataFrame, films: DataFrame, columns: "list[str]", null_safe: bool = False) -> DataFrame:
    """The pairs whose ``columns`` all equal a row of ``films``; the films add no columns.

    Plain equality never matches a null, so films with a null column drop out; with
    ``null_safe`` nulls match nulls. It is a semi join: repeated film rows do not
    multiply pairs."""
    keys = films.select(*columns).distinct()
    if not null_safe:
        return pairs.join(keys, columns, "left_semi")
    cond = reduce(lambda a, b: a & b, [pairs[c].eqNullSafe(keys[c]) for c in columns])
    return pairs.join(keys, cond, "left_semi")


def with_match_score(pairs: DataFrame, name: str = "score") -> DataFrame:
    """Add the qualifier score of each pair as ``name``."""
    return pairs.withColumn(name, match_score("url_type", "year"))


def keep_group_max(df: DataFrame, group: "list[str]", score: str) -> DataFrame:
    """Rows whose ``score`` equals the maximum of their group (nulls form groups), ties kept.

    The maximum is a partial aggregation, so a hot group is combined map-side; joining it
    back is many-to-one, which adaptive execution can split for a skewed group."""
    best = df.groupBy(*group).agg(F.max(score).alias("_best"))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(best[c]) for c in group])
    return df.join(best, cond & (df[score] == best["_best"]), "left_semi")


def best_per_group(scored: DataFrame, group: "tuple[str, ...]" = ("title", "year"), score: str = "score") -> DataFrame:
    """Within each group, the rows with the highest score, ties kept."""
    return keep_group_max(scored, list(group), score)


def filter_qualified(pairs: DataFrame) -> DataFrame:
    """Pairs whose qualifier is ``film`` or ``<year>_film`` (case-sensitive)."""
    q = F.col("url_type")
    return pairs.where((q == F.lit(FILM_QUALIFIER)) | (q == expected_qualifier("year")))


def resolve_ambiguous(pairs: DataFrame, group: "tuple[str, ...]" = ("title", "year")) -> DataFrame:
    """For pairs of films with several candidates: keep the pairs scoring above 0 whose
    score is the highest among pairs sharing ``group``; ties kept. Films with no
    positive candidate vanish."""
    scored = with_match_score(pairs, "_score").where(F.col("_score") > 0)
    return keep_group_max(scored, list(group), "_score").drop("_score")


def union_by_name(a: DataFrame, b: DataFrame, columns: "list[str] | None" = None) -> DataFrame:
    """UNION ALL aligned by column name, optionally projected to ``columns``."""
    out = a.unionByName(b)
    return out.select(*columns) if columns else out


def dedup_subset(pairs: DataFrame, subset: "list[str] | None" = None, score: "str | None" = None) -> DataFrame:
    """One row per distinct ``subset`` (nulls grouped). Its url and abstract come from the
    row with the highest ``score`` if given, then the smallest url, then the smallest
    abstract, nulls first. A partial aggregation: no group is gathered whole."""
    subset = subset or FILM_IDENTITY
    fields = ([(-F.col(score)).alias("neg_score")] if score else []) + [F.col("url"), F.col("abstract")]
    return pairs.groupBy(*subset).agg(F.min(F.struct(*fields)).alias("_pick")).select(
        *subset, F.col("_pick.url").alias("url"), F.col("_pick.abstract").alias("abstract")
    )


# ---------------------------------------------------------------- linkage without pairs


def article_candidates(articles: DataFrame) -> DataFrame:
    """One row per title key of the articles with a URL.

    Columns: ``title_clean``; ``n`` the number of articles; ``any_pick`` the smallest
    (url, abstract, url_type), which is *the* candidate when ``n = 1``; ``film_pick`` the
    smallest ``film`` candidate; ``year_picks`` a map from each ``<year>_film`` qualifier to
    its smallest candidate. The map holds at most one entry per possible year, so its size
    does not grow with the data.
    """
    arts = _articles_with_url(articles)
    per_qualifier = arts.groupBy(KEY, "url_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("url", "abstract")).alias("pick"),
    )
    is_year = F.col("url_type").rlike(_YEAR_QUALIFIER)
    is_film = F.col("url_type") == F.lit(FILM_QUALIFIER)
    return per_qualifier.groupBy(KEY).agg(
        F.sum("n").alias("n"),
        F.min(F.struct("pick.url", "pick.abstract", "url_type")).alias("any_pick"),
        F.min(F.when(is_film, F.col("pick"))).alias("film_pick"),
        F.map_from_entries(
            F.collect_list(F.when(is_year, F.struct("url_type", "pick")))
        ).alias("year_picks"),
    )


def film_candidates(
    films: DataFrame,
    articles: DataFrame,
    drop_incomplete: bool = True,
    dedup_input: bool = False,
    keep_unmatched: bool = False,
    partitions: "int | None" = None,
) -> DataFrame:
    """Per distinct film row: its columns, ``copies``, the candidate count ``n`` (copies
    multiplied) and ``chosen``, a struct (neg_score, url, abstract) of the article it links
    to, or null when it links to none.

    ``drop_incomplete`` removes films with a null column, which plain equality never
    matches. ``dedup_input`` counts identical rows once. ``keep_unmatched`` also returns
    films without candidates (``n = 0``). Title keys with more films than an average
    shuffle partition (one of ``partitions``, if given) are salted in the join with the
    article summary."""
    cols = _film_columns(films)
    if drop_incomplete:
        films = films.where(complete_rows(films, cols))
    groups = films.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    if dedup_input:
        groups = groups.withColumn("copies", F.lit(1).cast("bigint"))
    summary = article_candidates(articles)
    # A hot key's films are spread over buckets and its single summary row is repeated per bucket.
    buckets = skew.hot_key_buckets(films.select(KEY), KEY, partitions)
    joined = skew.salted_join(summary, groups, KEY, buckets, "right" if keep_unmatched else "inner", heavy_first=False)

    n = F.coalesce(F.col("copies") * F.col("n"), F.lit(0).cast("bigint"))
    expected = expected_qualifier("year")
    year_pick = F.when(expected.isNotNull(), F.try_element_at(F.col("year_picks"), expected))
    sole = F.col("any_pick")
    sole_score = match_score(sole.getField("url_type"), F.col("year"))

    def pick(score: Column, struct_col: Column) -> Column:
        return F.struct(
            (-score).alias("neg_score"),
            struct_col.getField("url").alias("url"),
            struct_col.getField("abstract").alias("abstract"),
        )

    chosen = (
        F.when(n == 1, pick(sole_score, sole))
        .when((n > 1) & year_pick.isNotNull(), pick(F.lit(2), year_pick))
        .when((n > 1) & F.col("film_pick").isNotNull(), pick(F.lit(1), F.col("film_pick")))
    )
    return joined.select(*cols, "copies", n.alias("n"), chosen.alias("chosen"))


def link_records(
    films: DataFrame,
    articles: DataFrame,
    drop_incomplete: bool = True,
    dedup_input: bool = False,
    partitions: "int | None" = None,
    per: "tuple[str, ...]" = (),
) -> DataFrame:
    """Link each prepared film to at most one article (see the module rules).

    ``films`` need ``title_clean``, ``year`` and the eight identity columns, with any types;
    ``articles`` need ``title_clean``, ``url``, ``abstract`` and ``url_type``.
    ``drop_incomplete=False`` also links films with null columns, nulls matching nulls;
    ``dedup_input=True`` counts identical film rows once. Films that differ in a column of ``per``,
    such as the day they arrived, are linked as catalogues of their own."""
    chosen = film_candidates(films, articles, drop_incomplete, dedup_input, partitions=partitions).where(
        F.col("chosen").isNotNull()
    )
    best = chosen.groupBy(*per, *FILM_IDENTITY).agg(F.min("chosen").alias("_pick"))
    return best.select(*per, *FILM_IDENTITY, F.col("_pick.url").alias("url"), F.col("_pick.abstract").alias("abstract"))


# ---------------------------------------------------------------- pairs that steps keep


def sole_candidate_pairs(films: DataFrame, articles: DataFrame, partitions: "int | None" = None) -> DataFrame:
    """The pairs of complete films that have exactly one candidate, and no other pairs built.

    Such a film has no copies and its title key a single article with a URL."""
    cols = _film_columns(films)
    single = films.where(complete_rows(films, cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where("copies = 1")
    sole = article_candidates(articles).where("n = 1").select(KEY, "any_pick.*")
    buckets = skew.hot_key_buckets(films.select(KEY), KEY, partitions)
    return skew.salted_join(sole, single.drop("copies"), KEY, buckets).select(*cols, *ARTICLE_PAYLOAD)


def qualified_pairs(films: DataFrame, articles: DataFrame, partitions: "int | None" = None) -> DataFrame:
    """The pairs that ``filter_qualified`` keeps of ``candidate_join``, and no other pairs built.

    Each film looks for two places, its title key with ``film`` and with ``<year>_film``, so
    the qualifier is part of the join key."""
    cols = _film_columns(films)
    qualifiers = F.array(F.lit(FILM_QUALIFIER), expected_qualifier("year"))
    wanted = films.select(*cols, F.explode(qualifiers).alias("_qualifier"))
    wanted = wanted.select(*cols, F.concat("_qualifier", F.lit(" "), KEY).alias("_place"))
    film_like = (F.col("url_type") == F.lit(FILM_QUALIFIER)) | F.col("url_type").rlike(_YEAR_QUALIFIER)
    offered = _articles_with_url(articles).where(film_like)
    offered = offered.select(F.concat("url_type", F.lit(" "), KEY).alias("_place"), *ARTICLE_PAYLOAD)
    buckets = skew.hot_key_buckets(offered.select("_place"), "_place", partitions)
    return skew.salted_join(wanted, offered, "_place", buckets).select(*cols, *ARTICLE_PAYLOAD)


def best_scored_pairs(films: DataFrame, articles: DataFrame, partitions: "int | None" = None) -> DataFrame:
    """What ``best_per_group`` keeps of the scored pairs of ``candidate_join``, and no other pairs moved.

    A score depends on the article's qualifier alone, so the distinct title keys and qualifiers
    tell the best score of each title and year. Films take it along into the join."""
    arts = _articles_with_url(articles)
    text = [F.lit("").alias(c) for c in ("url", "abstract")]
    kinds = arts.select(KEY, "url_type").distinct().select(KEY, "url_type", *text)
    tried = candidate_join(films.select("title", "year", KEY).distinct(), kinds, False, partitions)
    best = best_per_group(with_match_score(tried).select("title", "year", "score").distinct())
    best = best.select(F.col("title").alias("_title"), F.col("year").alias("_year"), F.col("score").alias("_best"))
    same = F.col("title").eqNullSafe(F.col("_title")) & F.col("year").eqNullSafe(F.col("_year"))
    pairs = candidate_join(films.join(best, same).drop("_title", "_year"), arts, False, partitions)
    return with_match_score(pairs).where("score = _best").drop("_best")


def smallest_candidates(films: DataFrame, articles: DataFrame, partitions: "int | None" = None) -> DataFrame:
    """Each distinct film with its candidate of the smallest URL, then abstract; films without
    candidates are left out. Articles are reduced to one per title key before the join."""
    smallest = _articles_with_url(articles).groupBy(KEY).agg(F.min(F.struct("url", "abstract")).alias("_pick"))
    buckets = skew.hot_key_buckets(films.select(KEY), KEY, partitions)
    joined = skew.salted_join(smallest, films.dropDuplicates(), KEY, buckets)
    return joined.select(*_film_columns(films), "_pick.url", "_pick.abstract")


# ---------------------------------------------------------------- the step composition


def link_records_stepwise(films: DataFrame, articles: DataFrame) -> DataFrame:
    """The same linkage composed from the step operators, materialising pairs. It exists to
    show and test that the pair-free plan keeps the rules."""
    complete = films.where(complete_rows(films, _film_columns(films)))
    pairs = candidate_join(complete, _articles_with_url(articles), keep_unmatched=False)
    routes = split_by_cardinality(candidate_count(pairs))
    cols = _film_columns(films)
    single = whole_row_join(pairs, routes.where(F.col("route") == "single"), cols)
    multiple = whole_row_join(pairs, routes.where(F.col("route") == "multiple"), cols)
    resolved = resolve_ambiguous(multiple)
    both = union_by_name(
        with_match_score(single), with_match_score(resolved), LINKED_COLUMNS + ["score"]
    )
    return dedup_subset(both, FILM_IDENTITY, score="score")
