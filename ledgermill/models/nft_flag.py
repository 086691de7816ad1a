"""Classify tokens as NFT collections based on their transfers, to fill in missing flags."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, length, log1p, when

from ledgermill.files import SharedPath
from ledgermill.functions.addresses import is_zero_address
from ledgermill.functions.amounts import is_digits
from ledgermill.functions.big_integers import MAX_DIGITS
from ledgermill.models.fitting import (
    feature_array,
    fit_classifier,
    probability,
    compute_ranking_metrics,
    report_metrics,
)
from ledgermill.plans.selections import contract_flags
from ledgermill.scratch import create_scratch_folder, snapshot
from ledgermill.sources.tables import FolderTables


def token_features(transfers: DataFrame) -> DataFrame:
    """Build the `features` array for each token.

    NFT IDs are short counters or long hashes, while fungible amounts fall in between in length.
    """

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    value = col("value")
    num_digits = when(is_digits(value, MAX_DIGITS), length(value))
    deduplicated = transfers.drop(
        "block_hash", "block_number", "block_timestamp"
    ).distinct()
    return deduplicated.groupBy("token_address").agg(
        feature_array(
            log1p(count("*")),
            fraction_where(is_zero_address("from_address")),
            fraction_where(is_zero_address("to_address")),
            fraction_where(num_digits <= 4),
            fraction_where(num_digits.between(5, 12)),
            fraction_where(num_digits > 40),
            fraction_where(num_digits.isNull()),
            fraction_where(value == "0"),
            fraction_where(value.endswith("000")),
        )
    )


def train_and_score_tokens(
    transfers: DataFrame, contracts: DataFrame, model_dir: SharedPath
) -> DataFrame:
    """Train on labelled tokens, save the model to a new `model_dir`, and score every token.

    Labelled tokens whose address ends in 0 to 3 are held out as a test set for reporting metrics.
    """
    split = (
        when(isnull("known_flag"), "unlabelled")
        .when(col("token_address").rlike(r"[0-3]\z"), "test")
        .otherwise("train")
    )
    flags = contract_flags(contracts).withColumnRenamed("is_erc721", "known_flag")
    features_df = token_features(transfers).join(flags, "token_address", "left")
    tokens = snapshot(features_df.withColumn("split", split)).rows

    model = fit_classifier(tokens.filter(col("split") == "train"), col("known_flag"))
    model.save(str(model_dir / "model"))
    scored = tokens.withColumn("score", probability(model)).drop("features")
    test_df = scored.filter(col("split") == "test")
    report_metrics(model_dir, compute_ranking_metrics(test_df, "score", "known_flag"))
    return scored


def score_tokens(transfers: DataFrame, model_dir: SharedPath) -> DataFrame:
    """Predict each token's NFT probability using a model saved by `train_and_score_tokens`."""
    model = LogisticRegressionModel.load(str(model_dir / "model"))
    return token_features(transfers).select(
        "token_address", probability(model).alias("score")
    )


def learn_nft_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transferred token with its known flag, dataset split and predicted score."""
    tables = FolderTables(spark, data_dir)
    return train_and_score_tokens(
        tables.token_transfers, tables.contracts, create_scratch_folder(spark, "model")
    )
