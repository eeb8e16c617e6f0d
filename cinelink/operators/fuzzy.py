"""Keys one edit apart, and clusters of keys connected by single edits.

Two strings are one insertion, deletion or substitution of a code point apart exactly
when one of these holds for their deletion variants (the string with one code point
removed, or the string itself):

* same length, and both with the code point at the same position removed are equal;
* the shorter string equals the longer one with some code point removed.

So every key is expanded to its length + 1 variants and keys are paired by an equi-join on
the variant, tagged with the kind of edit and the removed position so only true candidates
meet. The work grows with the sum of key lengths, not with the square of the number of
keys, and no all-pairs comparison is made.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_KEY_LENGTH = 5


def deletion_variants(keys: DataFrame, key: str) -> DataFrame:
    """(key, pos, variant): pos -1 is the key itself; pos i >= 0 has code point i removed."""
    pos = F.explode(F.sequence(F.lit(-1), F.length(key) - 1)).alias("pos")
    expanded = keys.select(key, pos)
    variant = F.when(F.col("pos") < 0, F.col(key)).otherwise(
        F.expr(f"concat(substring({key}, 1, pos), substring({key}, pos + 2))")
    )
    return expanded.select(key, "pos", variant.alias("variant"))


def _probe_keys(variants: DataFrame, key: str, side: str) -> DataFrame:
    """Tagged join keys of one side's variants.

    'S' (variant, pos): a code point removed at pos, met by the other side's removal at the
    same pos (substitution). 'I'/'D' (variant, -1): an original string is met by the other
    side's removals (one side is the other with one code point inserted). The left side
    sends originals as 'I' and removals as 'D'; the right side the reverse."""
    original, removal = ("I", "D") if side == "left" else ("D", "I")
    is_original = F.col("pos") < 0
    tags = F.when(is_original, F.array(F.struct(F.lit(original).alias("tag"), F.lit(-1).alias("at")))).otherwise(
        F.array(
            F.struct(F.lit("S").alias("tag"), F.col("pos").alias("at")),
            F.struct(F.lit(removal).alias("tag"), F.lit(-1).alias("at")),
        )
    )
    return variants.select(key, "variant", F.explode(tags).alias("_t")).select(key, "variant", "_t.tag", "_t.at")


def one_edit_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Distinct (left_key, right_key) pairs exactly one edit apart, both at least
    ``min_length`` code points long.

    Keys are made distinct before expansion, so a value repeated in many rows is expanded
    once, and one equi-join on (tag, variant, position) meets only true candidates."""
    lk = left.select(F.col(left_key).alias("_l")).where(F.length("_l") >= min_length).distinct()
    rk = right.select(F.col(right_key).alias("_r")).where(F.length("_r") >= min_length).distinct()
    lp = _probe_keys(deletion_variants(lk, "_l"), "_l", "left")
    rp = _probe_keys(deletion_variants(rk, "_r"), "_r", "right")
    pairs = lp.join(rp, ["tag", "variant", "at"]).where(F.col("_l") != F.col("_r"))
    return pairs.select(F.col("_l").alias(left_key), F.col("_r").alias(right_key)).distinct()


def _rank(column: str) -> Column:
    """Orders vertices by a hash, so that no input order makes long descending chains."""
    return F.struct(F.xxhash64(column).alias("r"), F.col(column).alias("v"))


def connected_components(vertices: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Label every vertex with the smallest vertex reachable from it.

    ``edges`` has columns ``src`` and ``dst``; one direction is enough. Each round points
    every vertex at its lowest-ranked neighbour, follows those pointers four steps, and
    replaces the ends of all edges by what they point at. Edges inside one group vanish, so
    the edge table shrinks by a constant share per round and the loop ends when none is
    left, whatever the length of the chains. Tables of a round are checkpointed to the
    session's checkpoint folder, so a lost executor never recomputes earlier rounds."""
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    labels = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    labels = labels.select("v", F.col("v").alias("label"))
    while not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.min(_rank("dst")).alias("low"))
        up = lowest.select("src", F.least(F.col("low"), _rank("src"))["v"].alias("up")).checkpoint()
        for _ in range(2):
            above = up.select(F.col("src").alias("up"), F.col("up").alias("top"))
            up = up.join(above, "up").select("src", F.col("top").alias("up"))
        up = up.checkpoint()
        by_label = up.select(F.col("src").alias("label"), F.col("up").alias("top"))
        labels = labels.join(by_label, "label", "left").select("v", F.coalesce("top", "label").alias("label")).checkpoint()
        by_dst = up.select(F.col("src").alias("dst"), F.col("up").alias("b"))
        moved = links.join(up, "src").join(by_dst, "dst").select(F.col("up").alias("src"), F.col("b").alias("dst"))
        links = moved.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    least = labels.groupBy("label").agg(F.min("v").alias("least"))
    named = labels.join(least, "label").select(F.col("v").alias(key), "least")
    return vertices.select(key).join(named, key, "left").select(key, F.coalesce("least", key).alias("label"))


def variant_clusters(keys: DataFrame, key: str, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """(key, cluster): the smallest key reachable through single-edit neighbours."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    pairs = one_edit_pairs(distinct, distinct.withColumnRenamed(key, "_other"), key, "_other", min_length)
    edges = pairs.select(F.col(key).alias("src"), F.col("_other").alias("dst"))
    labels = connected_components(distinct, edges, key)
    return labels.withColumnRenamed("label", "cluster")
