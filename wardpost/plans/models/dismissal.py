"""The chance that a request will be dismissed, learnt from those already settled."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, greatest, least, lit, zeroifnull

from wardpost import schemas
from wardpost.functions.text import normalize_code_or_null
from wardpost.plans.rules import lacks_address, lacks_name
from wardpost.plans.workqueue.revalidation import flag_billed
from wardpost.sources.workspace import materialize

_FEATURES = (
    "facility",
    "request_type",
    "age",
    "lacks_age",
    "lacks_name",
    "lacks_address",
    "lacks_charges",
)
_NUM_HASHED_FEATURES = 1 << 14
# Equal to a standard normal prior on each coefficient, so a small facility stays near the average.
_PRIOR_STRENGTH = 1.0


def predict_dismissal_risk(
    requests: DataFrame, charges: DataFrame, train_before: date
) -> DataFrame:
    """The `dismissal_risk` of each request dated `train_before` or later, by logistic regression.

    Only what is known when a request arrives goes in; its stage, lock and messages would give the
    answer away. The features are coarse, so the training rows collapse into weighted cells, and
    the optimizer's passes cost the same however many requests there are.
    """
    settled = requests.filter(
        (col("req_date") < train_before)
        & col("status_code").isin(schemas.DISMISSED, schemas.COMPLETED)
    )
    label = (col("status_code") == schemas.DISMISSED).cast("double").alias("label")
    cells = materialize(
        _with_features(settled, charges).groupBy(*_FEATURES, label).count(),
        "dismissal-cells",
    )
    seen = dict(cells.groupBy("label").agg(F.sum("count")).collect())

    recent = requests.filter(col("req_date") >= train_before)
    if len(seen) < 2:
        base_rate = (seen.get(1.0, 0) + 1) / (sum(seen.values()) + 2)
        return recent.select("req_id", lit(base_rate).alias("dismissal_risk"))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / sum(seen.values()),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    scored = regression.fit(hasher.transform(cells)).transform(
        hasher.transform(_with_features(recent, charges))
    )
    # The last digits depend on the order in which tasks added up their gradients.
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select("req_id", risk.alias("dismissal_risk"))


def _with_features(requests: DataFrame, charges: DataFrame) -> DataFrame:
    decade = floor(datediff("req_date", "dob") / 3652.5)
    flags = {
        "lacks_age": decade.isNull(),
        "lacks_name": lacks_name(),
        "lacks_address": lacks_address(),
        "lacks_charges": ~col("has_charges"),
    }
    return flag_billed(requests, charges).withColumns(
        {
            "facility": normalize_code_or_null("facility_code"),
            "request_type": normalize_code_or_null("request_type"),
            # Decades from the forties. Placeholder birth dates must not stretch the scale.
            "age": least(greatest(zeroifnull(decade - 4), lit(-4)), lit(5)).cast(
                "double"
            ),
            **{name: flag.cast("double") for name, flag in flags.items()},
        }
    )
