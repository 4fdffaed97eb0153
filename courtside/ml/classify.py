"""Text and vector classifiers as ``pyspark.ml`` pipelines, with accuracy and
confusion reports. Predicted labels are always decoded back to label values."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, Word2Vec
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIVE = "positive"
TEXTS_PER_TASK = 50_000


def binary_label(label: str = "label"):
    """1.0 for the abusive class ('positive'), 0.0 for the rest."""
    return F.when(F.col(label) == POSITIVE, 1.0).otherwise(0.0)


def decode_binary(prediction: str = "prediction"):
    return F.when(F.col(prediction) == 1.0, F.lit(POSITIVE)).otherwise(F.lit("negative"))


def word_vector_tasks(docs: DataFrame) -> int:
    """Tasks that learn word vectors. Each one learns on its own between two rounds, so it needs
    enough texts to learn from, however many cores there are."""
    return 1 + docs.count() // TEXTS_PER_TASK


def mlp_pipeline(words: str = "words", size: int = 100, layers=(100, 6, 5, 2), seed: int = 1234,
                 max_iter: int = 128, block: int = 512, partitions: int = 1) -> Pipeline:
    """Averaged word vectors, trained in ``partitions`` tasks, into a multilayer perceptron."""
    return Pipeline(stages=[
        Word2Vec(inputCol=words, outputCol="_x", vectorSize=size, minCount=1, seed=seed,
                 numPartitions=partitions, maxIter=2),
        MultilayerPerceptronClassifier(featuresCol="_x", labelCol="_y", layers=list(layers), seed=seed,
                                       maxIter=max_iter, blockSize=block),
    ])


def forest_pipeline(words: str = "words", size: int = 30, trees: int = 20, seed: int = 1234, partitions: int = 1) -> Pipeline:
    """Averaged word vectors, trained in ``partitions`` tasks, into a random forest."""
    return Pipeline(stages=[
        Word2Vec(inputCol=words, outputCol="_x", vectorSize=size, minCount=1, seed=seed,
                 numPartitions=partitions, maxIter=2),
        RandomForestClassifier(featuresCol="_x", labelCol="_y", numTrees=trees, seed=seed),
    ])


def fit_text_model(pipeline: Pipeline, train: DataFrame, label: str = "label") -> PipelineModel:
    return pipeline.fit(train.withColumn("_y", binary_label(label)))


def score_text(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Applies a fitted text model; ``predicted`` is the decoded label."""
    return model.transform(df).select(*keep, decode_binary("prediction").alias("predicted"))


def accuracy(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """correct, total, accuracy and error; a null on either side counts as wrong."""
    hit = F.col(label).isNotNull() & F.col(predicted).isNotNull() & (F.col(label) == F.col(predicted))
    return (
        pred.agg(F.count_if(hit).alias("correct"), F.count(F.lit(1)).alias("total"))
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")))
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))
    )


def confusion(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    return pred.groupBy(label, predicted).agg(F.count(F.lit(1)).alias("n"))


def forest_on_vectors(train: DataFrame, features: str, label: str, trees: int = 5, seed: int = 1234) -> PipelineModel:
    """Labels indexed by falling frequency, then a random forest; predictions decoded."""
    indexer = StringIndexer(inputCol="_label_text", outputCol="_y", stringOrderType="frequencyDesc").fit(
        train.withColumn("_label_text", F.col(label).cast("string"))
    )
    forest = RandomForestClassifier(featuresCol=features, labelCol="_y", numTrees=trees, seed=seed)
    decode = IndexToString(inputCol="prediction", outputCol="_predicted_text", labels=indexer.labels)
    return Pipeline(stages=[indexer, forest, decode]).fit(train.withColumn("_label_text", F.col(label).cast("string")))
