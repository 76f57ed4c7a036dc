"""A form classifier using logistic regression on hashed term frequencies.

Feature hashing needs no vocabulary, so the model has a fixed size and scoring needs no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.text import terms
from foliomill.workspace import materialize


class FormClassifier:
    """Binary classifier that predicts the probability that a text is a form."""

    def __init__(self, stages: PipelineModel):
        self._stages = stages

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_features: int = 2**17,
        l2_penalty: float = 0.5,
        max_iter: int = 25,
    ) -> "FormClassifier":
        """Train on the documents that have a non-null ``text`` and boolean ``label``.

        ``l2_penalty`` is relative to the summed loss, so regularization weakens as the training
        set grows.
        """
        labelled = documents.dropna(subset=["text", "label"])
        examples = materialize(
            labelled.select(terms("text").alias("terms"), F.col("label").cast("double"))
        )
        n_examples = examples.count()
        if not n_examples:
            raise ValueError("there are no labelled texts to learn from")
        stages = [
            HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features),
            Normalizer(inputCol="counts", outputCol="features"),
            LogisticRegression(
                family="binomial",
                regParam=l2_penalty / n_examples,
                maxIter=max_iter,
                standardization=False,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(examples))

    @classmethod
    def load(cls, folder: str) -> "FormClassifier":
        return cls(PipelineModel.load(folder))

    def save(self, folder: str) -> None:
        """Save the fitted pipeline, including the feature stages and model weights."""
        self._stages.save(folder)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column, which is null where ``text`` is null."""
        tokenized = documents.withColumn("terms", F.coalesce(terms("text"), F.array()))
        score = F.when(F.isnotnull("text"), vector_to_array("probability")[1])
        return self._stages.transform(tokenized).select(
            *documents.columns, score.alias("score")
        )
