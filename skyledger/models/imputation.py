"""Impute missing conditions in staged rows.

The model is a decision list. Features range from a row's full description to individual words and
its temperature band. Each feature seen in training predicts its most frequent condition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import clip
from skyledger.functions.temperature import is_finite
from skyledger.operators.joins import skew_aware_left_join
from skyledger.schemas import STAGING
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import read_table

# Feature kinds, from least to most specific. Predictions use the most specific one seen in training.
_ANY_ROW, _BAND, _WORD, _DESCRIPTION, _DESCRIPTION_AND_BAND = range(5)

_BAND_DEGREES = 5

# Staging contains duplicates, so a band needs this much support to override its description's rule.
_MIN_ROWS_PER_BAND = 100


def impute_conditions(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 2, 1)
) -> DataFrame:
    """Train on labelled rows before `test_from` and predict conditions for all other rows.

    Predictions cover rows with null `conditions` and all rows on or after `test_from`, whose actual
    `conditions` can be used to measure accuracy.
    """
    band = F.when(is_finite(), F.floor(clip(F.col("temp"), 100.0) / _BAND_DEGREES))
    staged = read_table(spark, data_dir, STAGING).withColumn(
        "band", band.cast("string")
    )
    is_train_row = F.isnotnull("conditions") & (F.col("date") < test_from)
    inference_df = staged.filter(~is_train_row).withColumn(
        "case", F.xxhash64("description", "band")
    )
    rule_priority = F.struct("kind", "confidence", "vote")
    predictions = (
        inference_df.select("case", "description", "band")
        .distinct()
        .select("case", F.inline(_extract_features()))
        .join(_learn_rules(staged.filter(is_train_row)), ["kind", "clue"])
        .groupBy("case")
        .agg(F.max_by("vote", rule_priority).alias("predicted_condition"))
    )
    imputed = skew_aware_left_join(
        inference_df, Scratch(spark).materialize(predictions), "case", spread_by="id"
    )
    return imputed.select("id", "conditions", "predicted_condition")


def _extract_features() -> Column:
    def build_feature(kind: int, *parts: Column | str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.concat_ws("|", *parts).alias("clue")
        )

    text = F.coalesce("description", F.lit(""))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
    row_features = F.array(
        build_feature(_ANY_ROW),
        build_feature(_BAND, "band"),
        build_feature(_DESCRIPTION, text),
        build_feature(_DESCRIPTION_AND_BAND, text, "band"),
    )
    return F.concat(
        row_features, F.transform(words, lambda word: build_feature(_WORD, word))
    )


def _learn_rules(train_df: DataFrame) -> DataFrame:
    """Compute each feature's support (`rows`), most frequent condition (`vote`) and `confidence`."""
    return (
        train_df.groupBy("description", "band", "conditions")
        .count()
        .select("conditions", "count", F.inline(_extract_features()))
        .groupBy("kind", "clue", "conditions")
        .agg(F.sum("count").alias("count"))
        .groupBy("kind", "clue")
        .agg(
            F.sum("count").alias("rows"),
            F.max_by("conditions", F.struct("count", "conditions")).alias("vote"),
            ((F.max("count") + 1) / (F.sum("count") + 2)).alias("confidence"),
        )
        .filter(
            (F.col("kind") != _DESCRIPTION_AND_BAND)
            | (F.col("rows") >= _MIN_ROWS_PER_BAND)
        )
    )
