"""Spelling variants of words, grouped under their most frequent form.

Every word of the vocabulary is a path through two tries, one read from its start and one
from its end. A place in a word is the pair of nodes around it: the prefix node before and
the suffix node after. Two words that differ in one letter meet where both skip that letter,
and a word with a letter more meets the shorter word where it skips the letter and the other
skips nothing. So an equi-join on pairs of integers finds every neighbour. At most as many
words meet at a pair as there are letters, however common the words are.

A node's number is a hash of its path, so that tasks number nodes alike without exchanging a
trie; where words meet, their letters are compared, so a clash of numbers changes nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

#: Letters of a word: basic Latin, and the Latin-1 block from the first accented one on.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: A word's code points and occurrences at least.
MIN_LENGTH, MIN_COUNT = 7, 2
#: A neighbour this many times as frequent as a word is its form.
RATIO = 10
#: One in so many pairs of document and word loses a letter, to model slips of the pen.
SLIP = 31

SCHEMA = "word string, form string, root string, n long, n_near long, form_n long"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_slips(word: Column, doc_id: Column) -> Column:
    """``word`` as the document spells it: one letter is missing where the checksum of both says so."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (h % F.length(word)).cast("int")
    return F.when(h % SLIP == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def vocabulary(words: DataFrame) -> DataFrame:
    """(word, n): how often each word of ``words`` (word) occurs, if long and frequent enough."""
    long_enough = words.where(F.length("word") >= MIN_LENGTH)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def _places(words: DataFrame) -> DataFrame:
    """Each place of each word: prefix and suffix node, and ``skips``, whether a letter between them is left out.

    ``first`` marks the first of equal letters in a row: leaving out any of them gives the same
    word, so only that place counts when a longer word meets a shorter one."""
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    rows = words.select("word", "n", at).select("word", "n", "at", F.explode(F.array(F.lit(True), F.lit(False))).alias("skips"))
    rows = rows.where("not skips or at < length(word)")
    letter = F.substring("word", F.col("at") + 1, F.lit(1))
    before = F.when(F.col("at") > 0, F.substring("word", F.col("at"), F.lit(1))).otherwise(F.lit(""))
    rest = F.substring("word", F.col("at") + 1 + F.col("skips").cast("int"), F.length("word"))
    return rows.select(
        F.xxhash64(F.substring("word", F.lit(1), F.col("at"))).alias("prefix_node"), F.xxhash64(rest).alias("suffix_node"),
        F.struct("word", "n", "at", "skips", (letter != before).alias("first")).alias("met"),
    )


def neighbours(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n) that has any: the number of words one edit away as
    ``n_near``, and the most frequent of them as ``best`` (less, word), ``less`` being its count negated."""
    meetings = _places(words).groupBy("prefix_node", "suffix_node").agg(F.collect_list("met").alias("all")).where(F.size("all") > 1)

    def around(place: Column) -> Column:
        start, skip = place["at"], place["skips"].cast("int")
        return F.concat(F.substring(place["word"], F.lit(1), start), F.lit(" "), F.substring(place["word"], start + 1 + skip, F.length(place["word"])))

    def near(other: Column) -> Column:
        mine = F.col("met")
        swapped = mine["skips"] & other["skips"] & (mine["word"] != other["word"])
        longer = mine["skips"] & mine["first"] & ~other["skips"]
        shorter = other["skips"] & other["first"] & ~mine["skips"]
        return (swapped | longer | shorter) & (around(mine) == around(other))

    ranked = F.transform(F.filter("all", near), lambda other: F.struct((-other["n"]).alias("less"), other["word"].alias("word")))
    found = meetings.select("all", F.explode("all").alias("met")).select("met.word", ranked.alias("near")).where(F.size("near") > 0)
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row per word of the vocabulary of ``words`` (word): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away (of equals the smallest), if it is at least
    ``RATIO`` times as frequent; ``root`` is the last form of the chain that starts there, or the
    word itself. Null words don't count, and other columns are ignored."""
    spark = words.sparkSession
    place = work_dir(spark, "spelling_variants")
    vocabulary(words).write.parquet(f"{place}/words")
    known = spark.read.parquet(f"{place}/words")
    form = F.when(-F.col("best.less") >= RATIO * F.col("n"), F.col("best"))
    formed = known.join(neighbours(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["word"].alias("form"), (-form["less"]).alias("form_n")
    )
    formed.write.parquet(f"{place}/formed")
    formed = spark.read.parquet(f"{place}/formed")
    # Each step is ten times as frequent, so a chain has fewer steps than a count has digits.
    # Following every pointer's pointer doubles the steps, until all point at a root.
    roots, step = formed.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{place}/roots{step}")
        roots = spark.read.parquet(f"{place}/roots{step}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots, step = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), step + 1
    named = formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return named.select("word", "form", "root", "n", "n_near", "form_n")


def document_words(docs: DataFrame) -> DataFrame:
    """(word): every word of the texts of ``docs`` (doc_id, text), with slips; a null text has none."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1)))
    # A shorter word can't become long enough.
    runs = docs.select("doc_id", run.alias("run")).where(F.length("run") >= MIN_LENGTH)
    return runs.select(with_slips(_lower(F.col("run")), F.col("doc_id")).alias("word"))


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among all words of ``documents``."""
    return spelling_variants(document_words(load_table(spark, tables_dir, "documents")))
