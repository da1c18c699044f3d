"""Score texts by a chain of linear classifiers.

Categories are predicted one after the other. Each model also sees the probabilities of the
categories before it; while it is trained these come from models that didn't see the row
(out-of-fold), so that it learns how far to trust them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.llm.tables import read

#: The chain for the ``labels`` table: categories by name, with the condition that makes a row positive.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
#: Labelled documents that the models are trained on, and the most frequent terms that they know.
TRAINING_ROWS, TERMS = 10_000, 1 << 15
FOLDS = 3
#: A letter of a script that is written without spaces between words.
UNSPACED = "[" + "".join(rf"\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tai_Le", "New_Tai_Lue", "Tai_Tham")) + "]"


def terms(text: Column) -> Column:
    """Different word stems of a text: its words in lower case, cut to 4 letters.

    Cut words stand for all their inflections and need no dictionary of a language. Where no spaces
    tell words apart, every 1 to 4 letters in a row are a term."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+"))
    parts = lambda w: F.flatten(F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.array(
        *(F.substr(w, i, F.lit(n)) for n in range(1, 5)))))
    stem = lambda w: F.substring(w, 1, 4)
    mixed = F.flatten(F.transform(words, lambda w: F.when(w.rlike(UNSPACED), parts(w)).otherwise(F.array(stem(w)))))
    return F.array_distinct(F.when(text.rlike(UNSPACED), mixed).otherwise(F.transform(words, stem)))


class Chain:
    """Models of the categories in order; ``models`` pairs a category with a model, or with the one
    probability that all its training rows gave."""

    def __init__(self, vocabulary, models: list) -> None:
        self.vocabulary, self.models = vocabulary, models

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_<category>`` to rows that have the column ``terms``, which is dropped."""
        rows = self.vocabulary.transform(rows) if self.vocabulary else rows
        for i, (category, model) in enumerate(self.models):
            rows = _predicted(rows, model, [c for c, _ in self.models[:i]], category)
        return rows.drop("terms", "features")


def _predicted(rows: DataFrame, model, earlier: list[str], category: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(f"p_{category}", F.lit(model))
    inputs = VectorAssembler(inputCols=["features", *(f"p_{c}" for c in earlier)], outputCol="_inputs")
    return model.transform(inputs.transform(rows)).withColumn(
        f"p_{category}", vector_to_array("_probability")[1]).drop("_inputs", "_raw", "_probability", "_class")


def _fitted(rows: DataFrame, earlier: list[str], category: str):
    known = rows.where(F.col(category).isNotNull())
    share, = known.agg(F.avg(F.col(category))).first()
    if share in (None, 0.0, 1.0):
        return float(share or 0.0)
    inputs = VectorAssembler(inputCols=["features", *(f"p_{c}" for c in earlier)], outputCol="_inputs").transform(known)
    return LogisticRegression(featuresCol="_inputs", labelCol=category, probabilityCol="_probability", rawPredictionCol="_raw",
                              predictionCol="_class", regParam=0.002, elasticNetParam=0.9, maxIter=30).fit(inputs)


def fit_chain(rows: DataFrame, categories: list[str], folds: int = FOLDS) -> Chain:
    """Train on rows with ``terms``, ``fold`` (0 to folds - 1) and a 0/1 column per category.

    A null category is not used for that category's model. A category that is always the same in
    training gets that as its probability; without any rows it is 0."""
    rows = rows.persist()
    count = rows.count()
    if not count:
        return Chain(None, [(category, 0.0) for category in categories])
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=TERMS, minDF=2,
                                 maxDF=max(2.0, count / 2), binary=True).fit(rows)
    seen = vocabulary.transform(rows).drop("terms").persist()
    kept, models = [rows, seen], []
    for i, category in enumerate(categories):
        models.append((category, _fitted(seen, categories[:i], category)))
        if category != categories[-1]:
            parts = [_predicted(seen.where(F.col("fold") == f), _fitted(seen.where(F.col("fold") != f), categories[:i], category),
                                categories[:i], category) for f in range(folds)]
            seen = parts[0]
            for part in parts[1:]:
                seen = seen.unionByName(part)
            seen = seen.persist()
            kept.append(seen)
    for frame in kept:
        frame.unpersist()
    return Chain(vocabulary, models)


def score_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Return ``doc``, the whole input row, with ``p_low_quality``, ``p_toxic`` and ``toxic``.

    The chain is trained on the documents of at most ``training_rows`` rows of ``labels`` (doc_id,
    quality, toxic), chosen by hash. A text without words is scored by the models' intercepts."""
    sample = labels.orderBy(F.xxhash64("doc_id", "quality", "toxic")).limit(training_rows).select(
        F.col("doc_id").alias("_id"), *(F.expr(f"double({positive})").alias(c) for c, positive in CATEGORIES.items()))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(  # bounded by training_rows
        terms(F.col("text")).alias("terms"), F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(FOLDS)).alias("fold"), *CATEGORIES)
    chain = fit_chain(known, list(CATEGORIES))
    scored = chain.score(docs.select(F.struct("*").alias("doc"), terms(docs["text"]).alias("terms")))
    return scored.withColumn("toxic", F.col("p_toxic") > 0.5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic."""
    scored = score_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc.doc_id", "p_low_quality", "p_toxic", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    return score_documents(docs, labels).where(~F.col("toxic")).select("doc.*")
