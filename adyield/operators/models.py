"""Spark ML estimators for application forecasts.

Least squares is Spark's Gaussian GLM with identity link: one distributed
pass builds the normal equations, which the driver solves (the system is
features x features). The forest is Spark's random-forest classifier in which
each application count is a class; its histograms are aggregated per node
across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Packs numeric columns into one vector column, in the given order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def assemble_feature_sets(df: DataFrame, sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """One vector column per named feature set, side by side, for tuning to choose from."""
    for name, cols in sets.items():
        df = assemble(df, cols, name)
    return df


def least_squares(
    label: str, features: str = "features", reg_param: float = 0.0
) -> GeneralizedLinearRegression:
    """Ordinary least squares with intercept; ``reg_param`` adds an L2 penalty."""
    return GeneralizedLinearRegression(
        family="gaussian",
        link="identity",
        labelCol=label,
        featuresCol=features,
        regParam=reg_param,
    )


def glm(
    label: str,
    features: str = "features",
    family: str = "gaussian",
    link: str = "identity",
    reg_param: float = 0.0,
    max_iter: int = 25,
) -> GeneralizedLinearRegression:
    """A generalized linear model fitted by iteratively reweighted least squares."""
    return GeneralizedLinearRegression(
        family=family,
        link=link,
        labelCol=label,
        featuresCol=features,
        regParam=reg_param,
        maxIter=max_iter,
    )


FOREST_MEMORY_MB = 256


def forest_classifier(
    label: str,
    features: str = "features",
    num_trees: int = 19,
    max_depth: int = 5,
    max_bins: int = 316,
    max_memory_mb: int = FOREST_MEMORY_MB,
    seed: int = 42,
) -> RandomForestClassifier:
    """Random forest over count classes.

    ``max_memory_mb`` budgets the split histograms of a task. It decides which
    nodes are split together, and with it how features are drawn, so it is the
    same in every session.
    """
    return RandomForestClassifier(
        labelCol=label,
        featuresCol=features,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        maxMemoryInMB=max_memory_mb,
        seed=seed,
        rawPredictionCol="",
        probabilityCol="",
    )


def linear_prediction(intercept: float, coefficients: Mapping[str, float]) -> Column:
    """``intercept + sum(coef * x)``; NULL when any input is NULL or NaN."""
    expr = F.lit(float(intercept))
    missing = F.lit(False)
    for name, coef in coefficients.items():
        x = F.col(name)
        expr = expr + F.lit(float(coef)) * x
        missing = missing | x.isNull() | F.isnan(x)
    return F.when(~missing, expr)


def coefficient_map(model, names: Sequence[str]) -> dict[str, float]:
    return {n: float(v) for n, v in zip(names, model.coefficients.toArray())}


_INVERSE_LINKS = {
    "identity": lambda eta: eta,
    "log": F.exp,
    "inverse": lambda eta: F.lit(1.0) / eta,
    "sqrt": lambda eta: eta * eta,
}


def glm_prediction(model, feature_columns) -> Column | None:
    """A fitted GLM's prediction as a column expression over the raw feature
    columns (the vector's inputs, in order); None when the link is not one of
    identity, log, inverse or sqrt."""
    link = model.getOrDefault("link") if model.isDefined("link") else None
    if link is None:
        family = model.getOrDefault("family")
        link = {"gaussian": "identity", "poisson": "log", "gamma": "inverse"}.get(family)
    inverse = _INVERSE_LINKS.get(link)
    if inverse is None:
        return None
    eta = F.lit(float(model.intercept))
    for name, coef in zip(feature_columns, model.coefficients.toArray()):
        eta = eta + F.lit(float(coef)) * F.col(name)
    return inverse(eta)
