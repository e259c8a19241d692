"""Learned views of the award history: deobligation risk and payout forecasts.

Both train on older cohorts, whose outcomes are known, and score recent ones.
Features are built with grouped aggregations per award over the rows of its
first obligation year only, so nothing that happened later leaks into them.
Training runs in Spark MLlib (distributed logistic regression); the payout
forecast is a chain-ladder model whose factors are a few rows per development
year, broadcast to the scoring join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.exprs import ACTION_DATE, AWARD, END, FY, LOAD_ORD, OB, OL, as_of_literal, last_non_null, money, sum0
from fundflow.operators.awards import COHORT
from fundflow.sources.storage import checkpointed

CATEGORIES = ["award_type_code", "cfda_number", "recipient_state_code", "awarding_sub_agency_name"]
NUMERIC = ["log_initial_obligation", "first_year_actions", "period_days", "first_month"]
# Transaction columns the feature builder reads.
FEATURE_COLUMNS = [AWARD, FY, OB, ACTION_DATE, "period_of_performance_start_date", END, *CATEGORIES]


def award_features(rows: DataFrame) -> DataFrame:
    """One row per award with a positive obligation: cohort, first-year features and the outcome.

    ``deobligated`` is 1 when the award has a negative action in a later
    fiscal year than its cohort, or when its net obligation ends at or below 0.
    """
    ob = F.col(OB)
    first_year = {
        "initial_obligation": sum0(F.when(ob > 0, ob)),
        "first_year_actions": F.count(F.lit(1)),
        "_first_date": F.min(F.when(ob > 0, F.col(ACTION_DATE))),
        "_start": F.min("period_of_performance_start_date"),
        "_end": F.max(END),
        **{c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col(LOAD_ORD))) for c in CATEGORIES},
    }
    # Every year of an award is summed up first, so that its raw rows need no join with its cohort.
    per_year = rows.where(F.col(AWARD).isNotNull()).groupBy(AWARD, FY).agg(
        *[value.alias(name) for name, value in first_year.items()],
        F.max(ob > 0).alias("_positive"),
        F.max(ob < 0).alias("_negative"),
        sum0(ob).alias("_net"),
    )
    positive_year = F.when(F.col("_positive"), F.col(FY))
    g = per_year.groupBy(AWARD).agg(
        F.min(positive_year).alias(COHORT),
        F.min_by(F.struct(*first_year), positive_year).alias("_first"),
        F.max(F.when(F.col("_negative"), F.col(FY))).alias("_last_negative"),
        sum0("_net").alias("net_obligation"),
    )
    later_negative = F.coalesce(F.col("_last_negative") > F.col(COHORT), F.lit(False))
    return g.where(F.col(COHORT).isNotNull()).select("*", "_first.*").select(
        AWARD,
        F.col(COHORT).cast("int").alias(COHORT),
        F.log1p(F.greatest(F.col("initial_obligation").cast("double"), F.lit(0.0))).alias("log_initial_obligation"),
        F.col("first_year_actions").cast("double").alias("first_year_actions"),
        F.coalesce(F.datediff("_end", "_start").cast("double"), F.lit(0.0)).alias("period_days"),
        F.coalesce(F.month("_first_date").cast("double"), F.lit(0.0)).alias("first_month"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORIES],
        F.when(later_negative | (F.col("net_obligation") <= 0), 1.0).otherwise(0.0).alias("label"),
    )


def risk_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORIES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_risk_model(features: DataFrame, last_training_cohort: int) -> PipelineModel:
    """Fit on cohorts up to ``last_training_cohort``, whose outcomes have had time to show."""
    return risk_pipeline().fit(features.where(F.col(COHORT) <= last_training_cohort))


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve of the model on labelled awards it was not trained on."""
    scored = model.transform(features)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def deobligation_risk(rows: DataFrame, last_training_cohort: int, first_scored_cohort: int) -> DataFrame:
    """Risk that each award of the recent cohorts is later deobligated or cancelled."""
    feats = checkpointed(award_features(rows))
    model = train_risk_model(feats, last_training_cohort)
    scored = model.transform(feats.where(F.col(COHORT) >= first_scored_cohort))
    return scored.select(
        AWARD,
        COHORT,
        *CATEGORIES[:2],
        vector_to_array("probability")[1].alias("risk_score"),
        F.col("label").cast("int").alias("observed_so_far"),
    )


# ---------------------------------------------------------------------------
# Payout curves
# ---------------------------------------------------------------------------

def outlay_development(rows: DataFrame) -> DataFrame:
    """Per award and development year (years since its cohort): the outlay known by then.

    An award's outlay in a year is its last non-null outlay in load order among
    that year's rows, carried forward to later years without a report. Years
    run from the cohort to the last fiscal year in the data.
    """
    ob = F.col(OB)
    r = rows.where(F.col(AWARD).isNotNull())
    per_year = r.groupBy(AWARD, FY).agg(
        last_non_null(OL, LOAD_ORD).alias("_ol"),
        sum0(ob).alias("_net"),
        F.max(ob > 0).alias("_pos"),
        last_non_null(END, LOAD_ORD).alias("_end"),
    )
    last_year = per_year.select(F.max(FY)).scalar()
    per_award = per_year.groupBy(AWARD).agg(
        F.min(F.when(F.col("_pos"), F.col(FY))).alias(COHORT),
        sum0("_net").alias("net_obligation"),
        last_non_null("_end", FY).alias("end_date"),
    ).where(F.col(COHORT).isNotNull())
    years = per_award.select(AWARD, COHORT, F.explode(F.sequence(F.col(COHORT), last_year)).alias(FY))
    filled = years.join(per_year.select(AWARD, FY, "_ol"), [AWARD, FY], "left")
    w = Window.partitionBy(AWARD).orderBy(FY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dev = filled.select(
        AWARD,
        FY,
        (F.col(FY) - F.col(COHORT)).cast("int").alias("development_year"),
        F.last("_ol", ignorenulls=True).over(w).alias("outlay_known"),
    )
    return dev.join(per_award, AWARD)


def development_factors(dev: DataFrame, last_training_cohort: int) -> DataFrame:
    """Chain-ladder factors: total known outlay at year k+1 over year k, for training cohorts.

    Only awards with a positive known outlay at year k and an observation at
    year k+1 count. One row per development year.
    """
    t = dev.where(F.col(COHORT) <= last_training_cohort)
    nxt = t.select(AWARD, (F.col("development_year") - 1).alias("development_year"), F.col("outlay_known").alias("_next"))
    pairs = t.join(nxt, [AWARD, "development_year"]).where(F.col("outlay_known") > 0)
    f = pairs.groupBy("development_year").agg(
        (F.sum(F.coalesce(F.col("_next"), F.col("outlay_known"))).cast("double") / F.sum("outlay_known").cast("double")).alias(
            "factor"
        ),
        F.count(F.lit(1)).alias("awards"),
    )
    return f


def payout_shares(dev: DataFrame, last_training_cohort: int) -> DataFrame:
    """Share of the training cohorts' net obligations outlayed by each development year; one row per year."""
    t = dev.where((F.col(COHORT) <= last_training_cohort) & (F.col("net_obligation") > 0))
    share = sum0("outlay_known").cast("double") / F.sum("net_obligation").cast("double")
    return t.groupBy("development_year").agg(share.alias("share"))


def outlay_forecast(
    rows: DataFrame, as_of: str, last_training_cohort: int, first_scored_cohort: int
) -> DataFrame:
    """Forecast outlay rate at the end date of each active award in the recent cohorts.

    The award's latest known outlay is developed by the factors of each year
    from its current development year up to the fiscal year of its end date
    (years beyond the training history use factor 1). An award that has not
    been paid yet has nothing to develop: it is expected to have paid out, by
    then, the share of its net obligation that older cohorts had at that age.
    """
    dev = checkpointed(outlay_development(rows))
    shares = payout_shares(dev, last_training_cohort)
    oldest = shares.select(F.max("development_year")).scalar()
    factors = F.broadcast(development_factors(dev, last_training_cohort))
    latest_k = dev.groupBy(AWARD).agg(F.max("development_year").alias("_k"))
    current = dev.join(latest_k, AWARD).where(F.col("development_year") == F.col("_k"))
    active = current.where(
        (F.col(COHORT) >= first_scored_cohort) & (F.col("end_date").cast("timestamp_ntz") >= as_of_literal(as_of))
    )
    end_fy = F.year("end_date") + F.when(F.month("end_date") >= 10, 1).otherwise(0)
    remaining = F.greatest(end_fy - F.col(FY), F.lit(0))
    steps = active.withColumn("_end_k", F.least(F.col("_k") + remaining, oldest)).withColumn(
        "_j",
        F.explode_outer(
            F.when(remaining > 0, F.sequence(F.col("_k"), F.col("_k") + remaining - 1)).otherwise(F.array().cast("array<int>"))
        ),
    )
    with_f = steps.join(factors.select(F.col("development_year").alias("_j"), "factor"), "_j", "left")
    g = with_f.groupBy(AWARD, COHORT, "end_date", "net_obligation", "outlay_known", "_k", "_end_k").agg(
        F.product(F.coalesce(F.col("factor"), F.lit(1.0))).alias("_cdf")
    )
    g = g.join(F.broadcast(shares.withColumnRenamed("development_year", "_end_k")), "_end_k", "left")
    unpaid = F.greatest(F.col("net_obligation").cast("double"), F.lit(0.0)) * F.coalesce("share", F.lit(0.0))
    forecast = F.when(F.col("outlay_known") > 0, F.col("outlay_known").cast("double") * F.col("_cdf")).otherwise(unpaid)
    return g.select(
        AWARD,
        COHORT,
        "end_date",
        money("net_obligation").alias("net_obligation"),
        money("outlay_known").alias("outlay_to_date"),
        F.col("_k").alias("development_year"),
        money(forecast).alias("forecast_outlay"),
        F.when(F.col("net_obligation") > 0, forecast / F.col("net_obligation").cast("double") * 100.0).alias(
            "forecast_outlay_rate"
        ),
    )


def cohort_payout_curve(dev: DataFrame) -> DataFrame:
    """Per cohort and development year: awards, net obligations, known outlays and their share.

    Built from ``outlay_development``: every award with a positive net
    obligation counts in each year from its cohort to the last extract year,
    with the outlay known by then (0 before its first report).
    """
    positive = dev.where(F.col("net_obligation") > 0)
    g = positive.groupBy(COHORT, "development_year").agg(
        F.count(F.lit(1)).alias("awards"),
        sum0("net_obligation").alias("_ob"),
        sum0("outlay_known").alias("_ol"),
    )
    return g.select(
        F.col(COHORT).cast("int").alias(COHORT),
        F.col("development_year").cast("int").alias("development_year"),
        "awards",
        money("_ob").alias("net_obligations"),
        money("_ol").alias("outlays_known"),
        (F.col("_ol").cast("double") / F.col("_ob").cast("double") * 100.0).alias("percent_outlayed"),
    )
