"""Train a classifier, score all examples, and persist the model with its evaluation reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from lendloom.functions import ColumnLike, as_column
from lendloom.operators.evaluation import compute_discrimination_metrics
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import create_literal_df
from lendloom.sources.store import TableStore

log = logging.getLogger(__name__)

TEST_FRACTION = 0.3
TRAIN = "train"


@dataclass(frozen=True)
class Classifier:
    """A binary classifier for ``label`` that writes its predicted probability to the column named by ``chance``.

    The pipeline returned by ``fit`` includes feature preprocessing, so the saved model can score raw rows later.
    ``influence`` returns unnormalised feature importances for the given rows.
    """

    name: str
    label: str
    chance: str
    fit: Callable[[DataFrame], PipelineModel]
    influence: Callable[[PipelineModel, DataFrame], Mapping[str, float]]

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        predictions = model.transform(df)
        has_probability = "probability" in predictions.columns
        probability = (
            vector_to_array(col("probability"))[1]
            if has_probability
            else col("prediction")
        )
        return predictions.select(*df.columns, probability.alias(self.chance))

    def importances(self, model: PipelineModel, train_df: DataFrame) -> DataFrame:
        """Return normalised feature importances in descending order."""
        raw_importances = self.influence(model, train_df)
        total = sum(raw_importances.values()) or 1.0
        ranked = enumerate(
            sorted(raw_importances, key=raw_importances.get, reverse=True), 1
        )
        records = [
            {
                "place": rank,
                "feature": name,
                "importance": raw_importances[name] / total,
            }
            for rank, name in ranked
        ]
        return create_literal_df(train_df.sparkSession, records)

    def load(self, store: TableStore) -> PipelineModel:
        return PipelineModel.load(store.current(f"{self.name}_model").path)

    def train_and_store(
        self, examples: DataFrame, split: ColumnLike, store: TableStore
    ) -> DataFrame:
        """Fit on the rows whose ``split`` is 'train' and return all rows scored.

        Writes ``<name>_model``, ``<name>_scores``, ``<name>_auc`` (per split) and ``<name>_importances``.
        If there are no training rows, every probability is 0.5 and existing outputs are left unchanged.
        """
        examples = materialise(examples)
        split = as_column(split)
        train_df = examples.filter(split == TRAIN)
        if train_df.isEmpty():
            log.warning("%s has no training rows; nothing is stored", self.name)
            return examples.withColumn(self.chance, lit(0.5))
        # Save and reload: a freshly fitted model references the session, which is not serialisable after observe().
        model = PipelineModel.load(
            store.save(f"{self.name}_model", self.fit(train_df).save)
        )
        scored_df = store.publish(f"{self.name}_scores", self.score(model, examples))
        eval_df = scored_df.withColumn("split", split)
        store.publish(
            f"{self.name}_auc",
            compute_discrimination_metrics(eval_df, ["split"], self.chance, self.label),
        )
        store.publish(f"{self.name}_importances", self.importances(model, train_df))
        return scored_df


def holdout_split() -> Column:
    return when(col("is_test"), "test").otherwise(TRAIN)
