"""Predict inspection scores and grade recoveries from each restaurant's prior history."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.analytics.star import (
    HAS_LETTER_GRADE,
    IS_DATED,
    IS_SCORED,
    build_inspection_timeline,
)
from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate, stack
from scullery.sources.storage import materialize

_RESTAURANT_DAY_KEY = ["camis", "inspection_date"]

# These columns are one-hot encoded, with null as its own category.
_CATEGORICAL_COLUMNS = [
    "cuisine_description",
    "boro",
    "zipcode",
    "inspection_program",
    "inspection_type",
]

# Per-restaurant rates are smoothed with a pseudo-count of two visits. The "unknown" feature
# lets the model learn the prior for those visits.
_HISTORY_FEATURES = {
    "unknown": "2 / (past_scored + 2)",
    "usual_score": "past_points / (past_scored + 2)",
    "previous_score": "coalesce(last_score, 0)",
    "is_new": "int(last_score IS NULL)",
    "time_away": "log1p(coalesce(days_away, 0))",
    "usual_citations": "past_citations / (past_visits + 2)",
    "usual_critical": "past_critical / (past_visits + 2)",
    "closure_rate": "past_closures / (past_visits + 2)",
}

# Ridge penalty, expressed as an equivalent number of training examples with zero effect.
_PRIOR_CASES = 30


def build_restaurant_history(
    inspections: DataFrame, violations: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return one row per restaurant and visit date, with its attributes and totals over strictly earlier dates.

    Facts are pre-aggregated by day, so each window partition is bounded by the number of dates.
    """
    visits = inspections.selectExpr(
        *_RESTAURANT_DAY_KEY,
        "1 AS visits",
        f"int({IS_SCORED}) AS scored",
        "score AS points",
        "int(is_closed) AS closures",
    )
    citations = violations.selectExpr(
        *_RESTAURANT_DAY_KEY, "1 AS citations", "int(is_critical) AS critical"
    )
    events = stack([visits, citations]).filter(IS_DATED)
    measures = events.columns[len(_RESTAURANT_DAY_KEY) :]
    daily_totals = aggregate(
        events,
        _RESTAURANT_DAY_KEY,
        **{name: F.sum(name).cast("double") for name in measures},
    )
    prior_days = (
        Window.partitionBy("camis")
        .orderBy("inspection_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_totals.select(
        *_RESTAURANT_DAY_KEY,
        *(
            F.coalesce(F.sum(name).over(prior_days), F.lit(0)).alias(f"past_{name}")
            for name in measures
        ),
        F.last(F.try_divide("points", "scored"), ignorenulls=True)
        .over(prior_days)
        .alias("last_score"),
        F.datediff("inspection_date", F.max("inspection_date").over(prior_days)).alias(
            "days_away"
        ),
    )
    return history.join(
        restaurants.select("camis", "cuisine_description", "boro", "zipcode"),
        "camis",
        "left",
    )


def predict_scores(
    inspections: DataFrame, violations: DataFrame, restaurants: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each scored inspection on or after ``cutoff`` with a ridge regression trained on earlier ones."""
    examples = inspections.filter(f"{IS_DATED} AND {IS_SCORED}").withColumn(
        "label", F.expr("double(score)")
    )
    examples = _with_features(
        examples, build_restaurant_history(inspections, violations, restaurants), {}
    )
    train_df = examples.filter(f"inspection_date < DATE '{cutoff}'")
    test_df = examples.filter(f"inspection_date >= DATE '{cutoff}'")
    n_train, label_mean, label_stddev = train_df.selectExpr(
        "count(*)", "avg(label)", "stddev_pop(label)"
    ).first()
    if label_stddev:
        # MLlib divides the penalty by the label's standard deviation.
        penalty = _PRIOR_CASES * label_stddev / n_train
        model = LinearRegression(
            solver="l-bfgs",
            standardization=False,
            regParam=penalty,
            maxIter=30,
            tol=1e-4,
        )
        predictions = model.fit(train_df).transform(test_df)
    else:
        predictions = test_df.withColumn("prediction", F.lit(label_mean or 0.0))
    return predictions.selectExpr(
        "inspection_id",
        "camis",
        "label AS actual_score",
        "greatest(prediction, 0) AS predicted_score",
    )


def predict_recovery(
    inspections: DataFrame, violations: DataFrame, restaurants: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability that each B or C grade on or after ``cutoff`` is followed by an A.

    Uses logistic regression. To avoid label leakage, an inspection is used for training only if its
    follow-up also precedes the cutoff.
    """
    graded = inspections.filter(f"{IS_DATED} AND {HAS_LETTER_GRADE}").select(
        "inspection_id",
        *_RESTAURANT_DAY_KEY,
        "inspection_program",
        "inspection_type",
        "grade",
        "score",
    )
    examples = (
        build_inspection_timeline(graded)
        .with_next(["grade", "inspection_date"])
        .filter("grade != 'A'")
    )
    extra_features = {
        "is_c": "int(grade = 'C')",
        "own_score": "coalesce(score, 0)",
        "unscored": "int(score IS NULL)",
    }
    examples = materialize(
        examples.withColumn("label", F.expr("double(next.grade = 'A')")), "follow-ups"
    )
    examples = _with_features(
        examples,
        build_restaurant_history(inspections, violations, restaurants),
        extra_features,
    )
    train_df = examples.filter(f"next.inspection_date < DATE '{cutoff}'")
    test_df = examples.filter(f"inspection_date >= DATE '{cutoff}'")
    n_train, n_recoveries = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < n_recoveries < n_train:
        model = LogisticRegression(
            standardization=False, regParam=_PRIOR_CASES / n_train, maxIter=30, tol=1e-4
        )
        test_df = model.fit(train_df).transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((n_recoveries + 1) / (n_train + 2))
    return test_df.select(
        "inspection_id",
        "camis",
        F.expr("label = 1 AS recovered"),
        probability.alias("p_recovery"),
    )


def _with_features(
    examples: DataFrame, history: DataFrame, extra_features: Mapping[str, str]
) -> DataFrame:
    """Add the ``features`` vector. Numeric features are square-root transformed to limit the influence of outliers."""
    numeric_features = {**_HISTORY_FEATURES, **extra_features}
    features_df = salted_join(
        examples, history, _RESTAURANT_DAY_KEY, ["inspection_id"]
    ).withColumns(
        {
            name: F.expr(f"sqrt(greatest({sql_expr}, 0))")
            for name, sql_expr in numeric_features.items()
        }
    )
    category_values = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in _CATEGORICAL_COLUMNS)
    )
    features_df = materialize(features_df, "cases").withColumn(
        "values", category_values
    )
    stages = [
        CountVectorizer(inputCol="values", outputCol="categories", vocabSize=2**31 - 1),
        VectorAssembler(
            inputCols=[*numeric_features, "categories"], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(features_df).transform(features_df)
