"""Estimate the effect of cuisine on inspection scores, controlling for zip code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.analytics.star import IS_SCORED, select_non_null_attributes, roll_up
from scullery.functions.numbers import mean
from scullery.operators.structure import aggregate, stack
from scullery.sources.storage import materialize, release

_RELATIVE_TOLERANCE = 1e-11


def adjusted_cuisine_scores(
    inspections: DataFrame,
    restaurants: DataFrame,
    penalty: float = 10,
    max_steps: int = 1000,
) -> DataFrame:
    """Return each cuisine's mean score and its score adjusted for zip code.

    The adjusted score is the citywide mean plus the cuisine's coefficient in a ridge regression on
    cuisine and zip code. Inspections are aggregated to one weighted row per cuisine and zip code,
    which does not change the solution. Coefficients stay distributed and are never collected to the
    driver. Raises ``ArithmeticError`` if the solver does not converge within ``max_steps`` iterations.
    """
    factors = select_non_null_attributes(restaurants, "cuisine_description", "zipcode")
    group_totals = roll_up(
        inspections.filter(IS_SCORED),
        factors,
        inspections=F.count("*"),
        points=F.sum("score"),
    )
    group_totals = materialize(group_totals, "cells")
    pooled_mean = mean(F.sum("points"), F.sum("inspections"))
    city_mean = group_totals.agg(pooled_mean).first()[0] or 0.0
    cuisine_term = "'cuisine ' || cuisine_description"
    zipcode_term = "'zip ' || zipcode"
    term_pairs = group_totals.select(
        F.expr(
            f"stack(2, {cuisine_term}, {zipcode_term}, {zipcode_term}, {cuisine_term}) AS (term, other)"
        ),
        F.expr("double(inspections) AS weight"),
        (mean("points", "inspections") - city_mean).alias("label"),
    )
    effects = _solve_conjugate_gradient(term_pairs, penalty, max_steps)
    cuisines = aggregate(
        group_totals,
        ["cuisine_description"],
        inspections=F.sum("inspections"),
        avg_score=pooled_mean,
    )
    adjusted = (F.col("effect") + city_mean).alias("adjusted_score")
    return (
        cuisines.withColumn("term", F.expr(cuisine_term))
        .join(effects, "term")
        .select(*cuisines.columns, adjusted)
    )


def _solve_conjugate_gradient(
    term_pairs: DataFrame, penalty: float, max_steps: int
) -> DataFrame:
    """Solve the normal equations by Jacobi-preconditioned conjugate gradient, storing each vector as a column."""
    state = aggregate(
        term_pairs,
        ["term"],
        diagonal=F.sum("weight") + penalty,
        residual=F.expr("sum(weight * label)"),
    )
    state = checkpoint = materialize(
        state.selectExpr("*", "0D AS effect", "residual / diagonal AS direction"),
        "effects",
    )
    vector_columns = state.columns[1:]
    tolerance = None
    for _ in range(max_steps):
        neighbours = term_pairs.join(
            state.selectExpr("term AS other", "direction"), "other"
        )
        matvec_terms = [
            neighbours.selectExpr("term", "weight * direction AS image"),
            state.selectExpr("*", "diagonal * direction AS image"),
        ]
        sum_exprs = {name: F.sum(name) for name in (*vector_columns, "image")}
        state = materialize(
            aggregate(stack(matvec_terms), ["term"], **sum_exprs), "effects"
        )
        release(checkpoint)
        checkpoint = state
        products = (
            "residual * residual / diagonal",
            "residual * image / diagonal",
            "image * image / diagonal",
            "direction * image",
        )
        error, cross_term, quadratic_term, curvature = state.selectExpr(
            *(f"sum({product})" for product in products)
        ).first()
        tolerance = tolerance or (error or 0) * _RELATIVE_TOLERANCE**2
        if not error or error <= tolerance:
            return state.select("term", "effect")
        step_size = error / curvature
        next_error = error - 2 * step_size * cross_term + step_size**2 * quadratic_term
        residual = F.col("residual") - step_size * F.col("image")
        state = state.select(
            "term",
            "diagonal",
            residual.alias("residual"),
            (F.col("effect") + step_size * F.col("direction")).alias("effect"),
            (
                residual / F.col("diagonal") + next_error / error * F.col("direction")
            ).alias("direction"),
        )
    raise ArithmeticError(f"the effects have not settled after {max_steps} steps")
