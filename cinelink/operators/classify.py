"""Which unqualified articles are about films, learnt from the qualified ones.

Articles whose URL carries a qualifier label themselves: ``film``, ``2004_film`` or
``2004_American_film`` say film, ``novel`` or ``album`` say not. A multinomial naive Bayes
model over hashed word counts of title and abstract is trained on them with Spark ML and
scores every article whose URL has no qualifier. Training is one distributed aggregation
of per-class word counts in a fixed-size feature space, so the model does not grow with
the data.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A qualifier naming a film: 'film', or ending in '_film'.
FILM_QUALIFIER_PATTERN = r"(^|_)film$"
NUM_FEATURES = 1 << 18


def labelled_articles(articles: DataFrame) -> DataFrame:
    """Articles with a qualifier, labelled 1.0 for film qualifiers and 0.0 otherwise."""
    qualified = articles.where(F.coalesce(F.col("url_type") != "", F.lit(False)))
    label = F.when(F.col("url_type").rlike(FILM_QUALIFIER_PATTERN), 1.0).otherwise(0.0)
    return qualified.withColumn("label", label)


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.concat_ws(" ", F.col("title"), F.col("abstract")))


def film_article_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit tokenizer, hashed word counts and multinomial naive Bayes on labelled articles."""
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="_features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(_text(labelled))


def score_articles(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """title, url, film_probability and is_film for every article given."""
    scored = model.transform(_text(articles))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("title", "url", p.alias("film_probability"), (F.col("prediction") == 1.0).alias("is_film"))


def classify_unqualified(articles: DataFrame) -> DataFrame:
    """Train on qualified articles and score the unqualified ones (empty qualifier)."""
    model = film_article_model(labelled_articles(articles))
    unqualified = articles.where(F.col("url_type") == "")
    return score_articles(model, unqualified)
