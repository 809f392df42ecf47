"""A nearest-neighbour price regressor that can be saved and loaded again.

The regressor is its prepared training rows together with the category levels
and the scaling that prepared them, so sessions scored in a later run are
treated exactly like the training rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import is_missing
from costwise.operators import legacy, neighbors


@dataclass
class PriceRegressor:
    rows: DataFrame
    preparation: legacy.Preparation

    def save(self, path: str) -> None:
        """Write to the new folder ``path``."""
        self.rows.select(legacy.ID, *self.preparation.features, legacy.TARGET).write.parquet(f"{path}/rows")
        text = json.dumps(asdict(self.preparation))
        self.rows.sparkSession.createDataFrame([(text,)], "preparation string").coalesce(1).write.parquet(f"{path}/preparation")

    def predict(self, prepared: DataFrame, row_id: str, k: int = neighbors.K) -> DataFrame:
        """``row_id`` and ``predicted``, the mean price of the ``k`` nearest training
        rows; at equal distance the lower session comes first.  Rows without any
        neighbour are absent."""
        return neighbors.knn_predict(self.rows, prepared, self.preparation.features,
                                     k=k, test_id=row_id, ties=[legacy.ID])


def fit_price_regressor(sessions: DataFrame) -> PriceRegressor:
    """A regressor over all complete rows of ``sessions``."""
    return PriceRegressor(*legacy.prepare_features(sessions))


def load_price_regressor(spark: SparkSession, path: str) -> PriceRegressor:
    saved = json.loads(spark.read.parquet(f"{path}/preparation").first()["preparation"])
    return PriceRegressor(spark.read.parquet(f"{path}/rows"), legacy.Preparation(**saved))


def fill_prices(sessions: DataFrame, regressor: PriceRegressor) -> DataFrame:
    """Predicted price of every session that lacks only its price."""
    types = {f.name: f.dataType for f in sessions.schema.fields}
    unpriced = sessions.where(is_missing(legacy.TARGET, types[legacy.TARGET])).drop(legacy.TARGET)
    asked = legacy.drop_incomplete(unpriced).dropDuplicates([legacy.ID])
    found = regressor.predict(regressor.preparation.apply(asked), legacy.ID)
    return asked.select(legacy.ID).join(found, legacy.ID, "left").select(
        legacy.ID, F.col("predicted").alias("predicted_price"))
