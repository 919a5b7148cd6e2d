"""Learned helpers for the catalogue: label classifiers with Spark ML.

Labels are short upper-case texts, so a bag of lower-cased words with hashed
term frequencies and IDF weights, fed to multinomial Naive Bayes, is enough. Naive
Bayes trains in one aggregation pass over the labelled rows, so it scales with the
catalogue; prediction is a map-side transform.

- ``label_group_classifier`` learns thematic groups from the group catalogue and
  predicts a group for each dictionary variable the catalogue misses;
- ``target_name_suggestions`` learns target names from labels already mapped by
  the trust rules and suggests a target for trust-like labels of new waves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.functions.text import canonicalize, slugify


def label_pipeline(label_col: str, num_features: int = 1 << 12, smoothing: float = 0.5) -> Pipeline:
    """Words of ``var_label`` -> hashed TF-IDF -> Naive Bayes over the classes in ``label_col``."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_y", handleInvalid="skip"),
        RegexTokenizer(inputCol="var_label", outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_y", predictionCol="_pred", probabilityCol="_prob",
                   rawPredictionCol="_raw", smoothing=smoothing, modelType="multinomial"),
    ])


def fit(rows: DataFrame, label_col: str) -> PipelineModel:
    return label_pipeline(label_col).fit(rows.where(F.col("var_label").isNotNull() & F.col(label_col).isNotNull()))


def predict(model: PipelineModel, rows: DataFrame, out_col: str) -> DataFrame:
    """Add the predicted class ``out_col`` and its probability ``probability``."""
    labels = model.stages[0].labels
    # The first stage indexes the training classes; new rows have no class yet.
    scored = PipelineModel(model.stages[1:]).transform(rows.where(F.col("var_label").isNotNull()))
    decode = IndexToString(inputCol="_pred", outputCol=out_col, labels=labels)
    out = decode.transform(scored).withColumn("probability", F.array_max(vector_to_array("_prob")))
    return out.drop("_words", "_tf", "_features", "_raw", "_prob", "_pred", "_y")


def held_out_accuracy(rows: DataFrame, label_col: str, key: Sequence[str], test_share: float = 0.2,
                      seed: int = 11) -> dict[str, float]:
    """Accuracy on rows held out by a hash of ``key``, next to always guessing the commonest class."""
    bucket = F.abs(F.xxhash64(*[F.col(k) for k in key], F.lit(seed))) % 1000
    train = rows.where(bucket >= int(test_share * 1000))
    test = rows.where(bucket < int(test_share * 1000))
    model = fit(train, label_col)
    scored = predict(model, test, "_guess")
    acc = scored.agg(F.avg((F.col("_guess") == F.col(label_col)).cast("double"))).first()[0]
    top = train.groupBy(label_col).count().orderBy(F.desc("count")).first()[0]
    base = test.agg(F.avg((F.col(label_col) == F.lit(top)).cast("double"))).first()[0]
    return {"accuracy": float(acc or 0.0), "majority": float(base or 0.0), "test_rows": float(test.count())}


def catalogue_training_rows(groups: DataFrame) -> DataFrame:
    """Distinct (var_label, var_group) pairs of the catalogue."""
    return groups.select("var_label", "var_group").where(F.col("var_label").isNotNull()).distinct()


def uncatalogued_variables(dictionary: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct dictionary variables whose (archive_id, exact label) is not in the catalogue."""
    listed = groups.select("archive_id", "var_label").distinct()
    return (
        dictionary.select("archive_id", "var_name", "var_label")
        .dropDuplicates(["archive_id", "var_name"])
        .where(F.col("var_label").isNotNull())
        .join(listed, ["archive_id", "var_label"], "left_anti")
    )


def label_group_classifier(groups: DataFrame, dictionary: DataFrame) -> DataFrame:
    """A predicted thematic group for every dictionary variable the catalogue misses."""
    model = fit(catalogue_training_rows(groups), "var_group")
    return predict(model, uncatalogued_variables(dictionary, groups), "var_group").select(
        "archive_id", "var_name", "var_label", "var_group", "probability"
    )


def target_name_suggestions(mapped: DataFrame, new_items: DataFrame, phrases: Sequence[str],
                            synonyms: Sequence[tuple[str, str]]) -> DataFrame:
    """A suggested target per trust-like label of new waves, with the text rules' answer beside it.

    ``mapped`` holds (var_label, target_var) of labels already mapped; ``new_items``
    holds (archive_id, var_name, var_label) of the new waves' trust-like labels.
    """
    model = fit(mapped.select("var_label", "target_var").distinct(), "target_var")
    rule = canonicalize(slugify(F.col("var_label"), phrases), synonyms)
    scored = predict(model, new_items, "suggested_target").withColumn("rule_target", rule)
    return scored.select(
        "archive_id", "var_name", "var_label", "suggested_target", "probability", "rule_target",
        (F.col("suggested_target") == F.col("rule_target")).alias("agrees"),
    )
