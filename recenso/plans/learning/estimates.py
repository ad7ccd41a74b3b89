"""Models that predict a sector's income or lack of sewer coverage from its other attributes.

20% of the labelled sectors are held out as a test set, selected by a hash of the sector code.
They are excluded from training, and their evaluation metrics are exported on every run.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    HOUSEHOLDS,
    INDICATORS,
    LITERACY_BANDS,
    MEAN_INCOME,
    SERVICES,
    get_source_variables,
)
from recenso.functions.arithmetic import (
    clamp,
    number,
    safe_divide,
    ratio_of_sums,
    uniform_hash,
    weighted_mean,
)
from recenso.model.census import Census
from recenso.model.indicators import illiteracy_rate
from recenso.model.territory import MUNICIPALITY_KEY, LOCATION_KEY
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.operators.ordered import running_sums
from recenso.session import materialize
from recenso.sources.exports import Export

TEST_SHARE = 0.2
INCOME_QUALITY_EXPORT = Export("income_prediction_quality", ("test_sectors",))
SEWER_QUALITY_EXPORT = Export("sewer_gap_quality", ("test_sectors",))

_RIDGE_PENALTY = 0.001


def _arcsine_transform(proportion: str) -> str:
    """Build SQL for the arcsine square root transform, which gives more weight to differences near 0 and 1."""
    return f"asin(sqrt({clamp(proportion, 0, 1)}))"


# Clamp each feature to a plausible range so that a mistyped count can't dominate the fit.
_PEOPLE_FEATURES = {
    "urban": "double(lower(trim(situacao)) = 'urbana')",
    "log_density": f"ln({clamp(safe_divide('pop_total', 'area_km2'), 0.01, 1e6)})",
    "log_household_size": f"ln({clamp(safe_divide('pop_total', HOUSEHOLDS), 1, 10)})",
    "illiteracy": _arcsine_transform(illiteracy_rate()),
}
_INCOME_FEATURES = {
    **_PEOPLE_FEATURES,
    **{
        f"illiteracy_{band}": _arcsine_transform(illiteracy_rate(band))
        for band in LITERACY_BANDS
    },
    "children": _arcsine_transform(
        safe_divide("double(pop_0_4) + pop_5_9 + pop_10_14", "pop_total")
    ),
    "elderly": _arcsine_transform(
        safe_divide("double(pop_60_69) + pop_70_mais", "pop_total")
    ),
    **{
        f"share_{service.name}": _arcsine_transform(
            safe_divide(service.name, HOUSEHOLDS)
        )
        for service in get_source_variables(SERVICES)
    },
}
_SEWER_FEATURES = {**_PEOPLE_FEATURES, "log_income": clamp(f"ln({MEAN_INCOME})", 0, 15)}


def income_prediction(
    spark: SparkSession, staging_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each inhabited sector's income by ridge regression of log income on demographic and service features."""
    observed_income = f"IF({MEAN_INCOME} > 0, {MEAN_INCOME}, NULL)"
    sectors = _build_examples(
        spark,
        staging_dir,
        f"ln({observed_income})",
        _INCOME_FEATURES,
        f"{observed_income} AS observed",
    )
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    log_income_expr = _fit_linear_model(
        sectors, list(_INCOME_FEATURES), estimator, link=lambda expr: expr
    )
    # Clamp the exponent so that the result stays a positive, finite double.
    income_expr = f"exp(least(greatest({log_income_expr}, -700), 700))"
    predictions = sectors.selectExpr(
        "cd_setor", "split", "observed", f"{income_expr} AS predicted"
    )

    metrics = aggregate(
        predictions.filter("split = 'test'"),
        [],
        test_sectors="count(*)",
        mean_squared_log_error="avg(pow(ln(predicted) - ln(observed), 2))",
        log_income_variance="var_pop(ln(observed))",
    )
    INCOME_QUALITY_EXPORT.write(metrics, output_dir)
    return predictions


def sewer_gap_classifier(
    spark: SparkSession, staging_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that most households in each inhabited sector lack a sewer, by logistic regression.

    Sewer coverage is spatially correlated, so the features include the labels of other training sectors
    in the same neighbourhood and municipality, as well as the sector's own demographics and income.
    """
    is_underserved = f"esgoto_rede_geral < {HOUSEHOLDS} / 2"
    sectors = _build_examples(
        spark, staging_dir, f"double({is_underserved})", _SEWER_FEATURES, *LOCATION_KEY
    )
    area_keys = {
        "neighbourhood_odds": LOCATION_KEY,
        "municipality_odds": MUNICIPALITY_KEY,
    }
    sectors = materialize(_with_area_log_odds(sectors, area_keys).drop(*LOCATION_KEY))
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4)
    features = [*_SEWER_FEATURES, *area_keys]
    probability_expr = _fit_linear_model(
        sectors, features, estimator, link=lambda logit: f"1 / (1 + exp(-({logit})))"
    )
    predictions = sectors.selectExpr(
        "cd_setor",
        "split",
        "label = 1 AS underserved",
        f"{probability_expr} AS probability",
    )
    SEWER_QUALITY_EXPORT.write(
        _evaluate_classifier(predictions.filter("split = 'test'")), output_dir
    )
    return predictions


def _build_examples(
    spark: SparkSession,
    staging_dir: str,
    label_expr: str,
    feature_exprs: Mapping[str, str],
    *extra_columns: str,
) -> DataFrame:
    """Build the `label`, `split` and feature columns for every sector that has households."""
    sectors = (
        Census(spark, staging_dir).profile(*INDICATORS).filter(f"{HOUSEHOLDS} > 0")
    )
    is_test = f"{uniform_hash('cd_setor')} < {TEST_SHARE}"
    split_expr = f"CASE WHEN isnull({label_expr}) THEN 'unlabelled' WHEN {is_test} THEN 'test' ELSE 'train' END"
    select_exprs = [
        f"{expr} AS {name}"
        for name, expr in {
            "label": label_expr,
            "split": split_expr,
            **feature_exprs,
        }.items()
    ]
    return materialize(sectors.selectExpr("cd_setor", *extra_columns, *select_exprs))


def _with_area_log_odds(
    sectors: DataFrame, area_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a leave-one-out target encoding per area key: the smoothed log odds of the area's other training labels."""
    training = sectors.filter("split = 'train'")
    for name, key in area_keys.items():
        label_counts = aggregate(
            training, key, yes="count_if(label = 1)", no="count_if(label = 0)"
        )
        positives = "coalesce(yes, 0) - int(split = 'train' AND label = 1)"
        negatives = "coalesce(no, 0) - int(split = 'train' AND label = 0)"
        log_odds_expr = f"ln(({positives} + 1) / ({negatives} + 1)) AS {name}"
        sectors = join_lookup(sectors, label_counts, key, "left").selectExpr(
            *sectors.columns, log_odds_expr
        )
    return sectors


def _fit_linear_model(
    sectors: DataFrame,
    features: list[str],
    estimator: LinearRegression | LogisticRegression,
    link: Callable[[str], str],
) -> str:
    """Fit a linear model on the training split and return its prediction as a SQL expression.

    Missing feature values are imputed with the training mean. If the label or all features are
    constant, fitting is skipped and the prediction is the mean label.
    """
    training = sectors.filter("split = 'train'")
    columns = ["label", *features]
    summary = training.selectExpr(
        *(
            f"struct(avg({name}) AS mean, min({name}) < max({name}) AS varies) AS {name}"
            for name in columns
        )
    ).first()
    non_constant_features = [name for name in features if summary[name].varies]
    centred_exprs = {
        name: f"coalesce({name} - {number(summary[name].mean)}, 0D)"
        for name in non_constant_features
    }
    if not (summary.label.varies and centred_exprs):
        return link("0D") if summary.label.mean is None else number(summary.label.mean)

    imputed = training.selectExpr(
        "label", *(f"{expr} AS {name}" for name, expr in centred_exprs.items())
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(centred_exprs), outputCol="features").transform(
            imputed
        )
    )
    terms = [
        f"{number(weight)} * {expr}"
        for weight, expr in zip(model.coefficients.toArray(), centred_exprs.values())
    ]
    return link(" + ".join([number(model.intercept), *terms]))


def _evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC, the probability that an underserved sector outranks a served one."""
    label_counts = aggregate(
        predictions,
        ["probability"],
        yes="double(count_if(underserved))",
        no="double(count_if(NOT underserved))",
    )
    return aggregate(
        running_sums(label_counts, [], ["probability"], ["no"]),
        [],
        test_sectors="bigint(coalesce(sum(yes + no), 0))",
        underserved_share=ratio_of_sums("yes", "yes + no"),
        mean_probability=weighted_mean("probability", "yes + no"),
        area_under_roc=safe_divide(
            "sum(yes * (no_before + no / 2))", "sum(yes) * sum(no)"
        ),
    )
