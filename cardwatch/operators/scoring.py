"""Scoring: fallback rules, the fraud flag, model scores and logged endpoint predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.jsonx import as_array, json_kind, with_strict_json


def feature_array(amount: Column = None) -> Column:
    """The model input, in the training order: amount, count, sum, travel flag, as doubles."""
    cols = [F.col(c) for c in config.FEATURE_COLUMNS]
    if amount is not None:
        cols[0] = amount
    return F.array(*[c.cast("double") for c in cols])


def rule_conditions() -> dict[str, Column]:
    """The fallback rules by name, each a boolean Column over amount and the three features."""
    amount = F.col("amount")
    count = F.col("tx_count_10m")
    total = F.col("tx_sum_10m")
    return {
        "high_amount": amount > F.lit(config.HIGH_AMOUNT_LIMIT),
        "impossible_travel": F.col("impossible_travel") == 1,
        "burst": (count >= config.BURST_MIN_COUNT) & (total > F.lit(config.BURST_MIN_SUM)),
        "medium_spend": (count >= config.MEDIUM_MIN_COUNT) & (amount > F.lit(config.MEDIUM_MIN_AMOUNT)),
    }


RULE_SCORES = {
    "high_amount": config.HIGH_AMOUNT_SCORE,
    "impossible_travel": config.IMPOSSIBLE_TRAVEL_SCORE,
    "burst": config.BURST_SCORE,
    "medium_spend": config.MEDIUM_SPEND_SCORE,
}


def rule_score() -> Column:
    """Highest score among the matching rules; the 0.01 baseline always matches."""
    conds = rule_conditions()
    return F.greatest(
        F.lit(config.BASELINE_SCORE),
        *[F.when(conds[name], F.lit(score)) for name, score in RULE_SCORES.items()],
    )


def rule_reasons() -> Column:
    """Names of all matching rules, in ascending order."""
    conds = rule_conditions()
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()])))


def flag(probability: Column, threshold: float = config.FRAUD_THRESHOLD) -> Column:
    """``probability >= threshold``; NULL stays NULL."""
    return probability >= F.lit(threshold)


def score_rules(featured: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` from the rules and ``model_version`` naming the rule scorer."""
    return featured.select(
        "*",
        rule_score().alias("fraud_probability"),
        F.lit(config.RULES_MODEL_VERSION).alias("model_version"),
    )


def flag_fraud(scored: DataFrame, threshold: float = config.FRAUD_THRESHOLD) -> DataFrame:
    """Add ``is_fraud``: the score reaches the alert threshold."""
    return scored.select("*", flag(F.col("fraud_probability"), threshold).alias("is_fraud"))


def by_rules(featured: DataFrame) -> DataFrame:
    """Score and flag with the rules: the default scorer of the jobs."""
    return flag_fraud(score_rules(featured))


def with_prediction_probability(df: DataFrame, response: str = "response", out: str = "probability") -> DataFrame:
    """Add ``out``: the fraud probability in a raw prediction text, or NULL for a failed call.

    The text must be a strict JSON list.  Its first element is the prediction: a
    number, or a list whose second element (first, when it has one) is taken.
    Anything else, and any value outside [0, 1], is a failure.  Each step is a
    column of its own, so the parse runs once per row.
    """
    from cardwatch.operators.validate import computed_once

    cols = df.columns
    step = with_strict_json(df, F.col(response), "_doc")
    step = computed_once(step, {"_items": as_array(F.when(json_kind(F.col("_doc")) == "array", F.col("_doc")))})
    step = computed_once(step, {"_first": F.try_element_at(F.col("_items"), F.lit(1))})
    step = computed_once(step, {"_fkind": json_kind(F.col("_first"))})
    step = computed_once(
        step, {"_inner": as_array(F.when(F.col("_fkind") == "array", F.col("_first")))}
    )
    inner = F.col("_inner")
    chosen = (
        F.when(F.col("_fkind") == "number", F.col("_first"))
        .when(F.size(inner) >= 2, F.try_element_at(inner, F.lit(2)))
        .when(F.size(inner) == 1, F.try_element_at(inner, F.lit(1)))
    )
    step = computed_once(step, {"_chosen": chosen})
    step = computed_once(
        step,
        {"_p": F.when(json_kind(F.col("_chosen")) == "number",
                      F.try_variant_get(F.col("_chosen"), "$", "double"))},
    )
    p = F.col("_p")
    return step.select(*cols, F.when((p >= 0.0) & (p <= 1.0), p).alias(out))


def normalize_predictions(responses: DataFrame) -> DataFrame:
    """Each logged model call with the probability it returned (NULL when it failed)."""
    return with_prediction_probability(responses).select("call_id", "transaction_id", "probability")


def latest_predictions(responses: DataFrame) -> DataFrame:
    """Per transaction, the probability of its latest successful call (by time, then call id).

    An aggregate with map-side combine, so a transaction retried many times does not
    land in one task.
    """
    ok = with_prediction_probability(
        responses.select("transaction_id", "requested_at", "call_id", "response")
    ).where(F.col("probability").isNotNull())
    return ok.groupBy("transaction_id").agg(
        F.max(F.struct("requested_at", "call_id", "probability")).getField("probability").alias(
            "model_probability"
        )
    )


def score_with_fallback(
    featured: DataFrame, responses: DataFrame, model_label: str = config.DEFAULT_MODEL_LABEL
) -> DataFrame:
    """Score with the logged model prediction where one succeeded, else with the rules."""
    preds = latest_predictions(responses)
    joined = featured.join(preds, "transaction_id", "left")
    model_p = F.col("model_probability")
    p = F.coalesce(model_p, rule_score())
    return joined.select(
        "*",
        p.alias("fraud_probability"),
        flag(p).alias("is_fraud"),
        F.when(model_p.isNotNull(), F.lit(model_label))
        .otherwise(F.lit(config.RULES_MODEL_VERSION))
        .alias("model_version"),
    ).drop("model_probability")


def with_model_fallback(scored: DataFrame, probability: Column, model_label: str) -> DataFrame:
    """Use a model probability where usable (finite, within [0, 1]); the rules elsewhere."""
    usable = probability.isNotNull() & ~F.isnan(probability) & (probability >= 0.0) & (probability <= 1.0)
    p = F.when(usable, probability).otherwise(rule_score())
    return scored.select(
        "*",
        p.alias("fraud_probability"),
        flag(p).alias("is_fraud"),
        F.when(usable, F.lit(model_label)).otherwise(F.lit(config.RULES_MODEL_VERSION)).alias(
            "model_version"
        ),
    )
