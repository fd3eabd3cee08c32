"""Predict loan size and impute gender from borrower profiles.

Both models are regressions with one coefficient per category and a linear yearly trend. The facts
are pre-aggregated to one weighted row per profile and year. This gives the same fit as the raw
rows and scans the history only once, regardless of the number of solver iterations. Categories
not seen in training are treated as average.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.arithmetic import safe_divide
from lendlens.functions.text import folded, or_blank
from lendlens.period import FIRST_YEAR, RUN_YEAR
from lendlens.sources.scratch import materialize
from lendlens.sources.warehouse import Facts, Warehouse

SIZE_PROFILE = ("gender", "age_band", "sector_group", "scheme", "tenor_band")
GENDER_PROFILE = ("scheme", "sector_group", "age_band", "financing_band")

# Ridge penalty strength, as an equivalent number of rows. Keeps every coefficient finite.
_PRIOR_ROWS = 1.0
_DEFAULT_PREDICTIONS = {"gaussian": 0.0, "binomial": 0.5}


def expected_loan_sizes(facts: Facts, first_year: int, year: int) -> DataFrame:
    """Return actual and predicted mean log loan size per profile in the current facts of `year`."""
    has_loans = (F.col("borrowers") > 0) & (F.col("disbursed") > 0)
    log_size = F.log(safe_divide("disbursed", "borrowers"))
    history = facts.history.filter(
        has_loans & F.col("loan_year").between(first_year, year - 1)
    )
    profiles = (
        facts.current.filter(has_loans & (F.col("loan_year") == year))
        .groupBy(*map(or_blank, SIZE_PROFILE))
        .agg(F.count("*").alias("row_count"), F.avg(log_size).alias("actual_size"))
    )
    predict = _fit_regression(history, SIZE_PROFILE, log_size, "gaussian", year)
    return predict(profiles).withColumnRenamed("prediction", "predicted_size")


def impute_gender(facts: Facts, first_year: int, year: int) -> DataFrame:
    """Estimate how many unknown-gender borrowers are women, per current profile in `year`."""
    has_borrowers = F.col("borrowers") > 0
    is_female, is_male = (F.col("gender").eqNullSafe(code) for code in "FM")
    unknown_borrowers = F.when(is_female | is_male, 0).otherwise(F.col("borrowers"))
    is_training = F.col("loan_year").between(first_year, year - 1)
    history = facts.history.filter(has_borrowers & is_training & (is_female | is_male))
    profiles = (
        facts.current.filter(has_borrowers & (F.col("loan_year") == year))
        .groupBy(*map(or_blank, GENDER_PROFILE))
        .agg(
            F.count_if(is_female).alias("female_rows"),
            F.count_if(is_male).alias("male_rows"),
            F.sum(unknown_borrowers).alias("unknown_borrowers"),
        )
    )
    predict = _fit_regression(
        history, GENDER_PROFILE, is_female.cast("double"), "binomial", year
    )
    scored = predict(profiles).withColumnRenamed("prediction", "p_female")
    return scored.withColumn(
        "imputed_female", F.col("p_female") * F.col("unknown_borrowers")
    )


def loan_size_model(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    year: int = RUN_YEAR,
) -> DataFrame:
    """Compare actual and expected loan sizes for each borrower profile in `year`."""
    return expected_loan_sizes(Warehouse(spark, data_dir).facts(), first_year, year)


def gender_imputation(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    year: int = RUN_YEAR,
) -> DataFrame:
    """Estimate the breakdown of the unknown category in the gender chart."""
    return impute_gender(Warehouse(spark, data_dir).facts(), first_year, year)


def _fit_regression(
    history: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    family: str,
    year: int,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a regression and return a function that adds the `prediction` of `target` for `year`."""
    categories = F.array(
        *(F.concat(F.lit(f"{name}="), folded(name)) for name in feature_cols)
    )
    training = materialize(
        history.groupBy(
            *map(or_blank, feature_cols), (year - F.col("loan_year")).alias("years_ago")
        )
        .agg(F.count("*").alias("weight"), F.avg(target).alias("label"))
        .select(categories.alias("traits"), "years_ago", "weight", "label")
    )
    num_rows, min_label, max_label = training.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        constant = min_label if num_rows else _DEFAULT_PREDICTIONS[family]
        return lambda profiles: profiles.withColumn("prediction", F.lit(constant))

    params = {
        "weightCol": "weight",
        "regParam": _PRIOR_ROWS / num_rows,
        "standardization": False,
    }
    if family == "binomial":
        training = _to_weighted_binary_labels(training)
        regression, prediction = (
            LogisticRegression(**params),
            vector_to_array("probability")[1],
        )
    else:
        regression, prediction = LinearRegression(solver="l-bfgs", **params), F.col(
            "prediction"
        )
    vocab_size = training.select(F.explode("traits")).distinct().count()
    stages = [
        CountVectorizer(inputCol="traits", outputCol="effects", vocabSize=vocab_size),
        VectorAssembler(inputCols=["effects", "years_ago"], outputCol="features"),
        regression,
    ]
    model = Pipeline(stages=stages).fit(training)

    def predict(profiles: DataFrame) -> DataFrame:
        features = profiles.withColumns({"traits": categories, "years_ago": F.lit(0)})
        return model.transform(features).select(
            *profiles.columns, prediction.alias("prediction")
        )

    return predict


def _to_weighted_binary_labels(training: DataFrame) -> DataFrame:
    """Split each row into a positive and a negative example, weighted by its fractional `label`."""
    pos_weight = F.col("weight") * F.col("label")
    classes = F.stack(
        F.lit(2), F.lit(1.0), pos_weight, F.lit(0.0), F.col("weight") - pos_weight
    )
    return training.select("traits", "years_ago", classes.alias("label", "weight"))
