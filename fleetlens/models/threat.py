"""Score files that the reputation service has not rated, using a model trained on the rated ones."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.paths import normalize_directory
from fleetlens.functions.text import fold
from fleetlens.operators.joins import join_lookups
from fleetlens.plans.lookups import file_flags, names, build_path_lookup
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import materialize, require_new_output_location

log = logging.getLogger(__name__)

FEATURES = (
    "is_unsigned",
    "lacks_company",
    "lacks_product",
    "publisher",
    "company",
    "product",
    "flags",
    "area",
    "folder",
    "extension",
)


def build_file_features(snapshot: Snapshot) -> DataFrame:
    """Return each file's :data:`FEATURES`, ``label`` and ``split``.

    All features are available when a file is first seen. Every fifth rated file is held out for evaluation.
    """
    file_catalog = snapshot.table("antibodies").select(
        "antibody_id",
        "threat",
        "publisher_id",
        "company",
        "product_name",
        "flags",
        "gen_flags",
        "pathname_id",
        "filename_id",
    )
    directory = F.translate(normalize_directory("path"), "\\", "/")
    split = F.expr(
        "CASE WHEN threat IS NULL THEN 'unrated' WHEN antibody_id % 5 = 0 THEN 'test' ELSE 'train' END"
    )
    return join_lookups(
        file_catalog, names(snapshot), build_path_lookup(snapshot)
    ).select(
        "antibody_id",
        split.alias("split"),
        F.expr("double(threat > 0) AS label"),
        F.expr("publisher_id <=> 0 AS is_unsigned"),
        F.expr("company IS NULL AS lacks_company"),
        F.expr("product_name IS NULL AS lacks_product"),
        F.expr("string(publisher_id) AS publisher"),
        fold("company").alias("company"),
        fold("product_name").alias("product"),
        file_flags().cast("string").alias("flags"),
        F.substring_index(directory, "/", 2).alias("area"),
        F.substring_index(directory, "/", 4).alias("folder"),
        F.regexp_extract(fold("name"), r"\.([^.]*)\z", 1).alias("extension"),
    )


@dataclass(frozen=True)
class ThreatModel:
    """Logistic regression on hashed features, so model size is independent of vendor and folder cardinality.

    If the training data has only one class, no pipeline is fitted and every file is scored with the base rate.
    """

    base_rate: float
    pipeline: PipelineModel | None

    @classmethod
    def train(cls, train_df: DataFrame) -> "ThreatModel":
        file_count, base_rate = train_df.selectExpr(
            "count(*)", "coalesce(avg(label), 0)"
        ).first()
        if base_rate in (0, 1):
            return cls(base_rate, None)
        hasher = FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**15
        )
        # Without standardization, the L2 penalty shrinks rare features most, and it weakens as the training set grows.
        # It also makes the loss strictly convex, so the tolerance is the only stopping criterion needed.
        regression = LogisticRegression(
            regParam=5 / file_count, standardization=False, maxIter=2**31 - 1, tol=1e-4
        )
        return cls(base_rate, Pipeline(stages=[hasher, regression]).fit(train_df))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the estimated probability that a file is harmful, to rows of :func:`build_file_features`."""
        if self.pipeline is None:
            return features_df.withColumn("score", F.lit(self.base_rate))
        score = vector_to_array(F.col("probability"))[1]
        return self.pipeline.transform(features_df).select(
            *features_df.columns, score.alias("score")
        )

    def quality(self, test_df: DataFrame) -> dict:
        """Return the held-out class counts and, if both classes are present, the ROC AUC."""
        counts = test_df.selectExpr(
            "count_if(label = 1) AS harmful", "count_if(label = 0) AS clean"
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        return counts.asDict() | {
            "area_under_roc": (
                evaluator.evaluate(self.score(test_df)) if all(counts) else None
            )
        }

    def save(self, model_dir: Location, metrics: dict) -> None:
        with model_dir.publishing() as staging_dir:
            (staging_dir / "model.json").write_text(
                json.dumps({"base_rate": self.base_rate, "held_out": metrics}, indent=2)
            )
            if self.pipeline is not None:
                self.pipeline.save(str(staging_dir / "pipeline"))

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> "ThreatModel":
        model_dir = Location(spark, path)
        pipeline = (
            PipelineModel.load(str(model_dir / "pipeline"))
            if (model_dir / "pipeline").exists()
            else None
        )
        return cls(
            json.loads((model_dir / "model.json").read_text())["base_rate"], pipeline
        )


def file_threat_scores(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Score each file's probability of being harmful, and save the model and its held-out metrics to ``output``."""
    model_dir = require_new_output_location(spark, output, "threat_model")
    features_df = materialize(build_file_features(open_snapshot(spark, source)))
    model = ThreatModel.train(features_df.filter("split = 'train'"))
    metrics = model.quality(features_df.filter("split = 'test'"))
    model.save(model_dir, metrics)
    log.info("Saved the threat model to %s; on held-out files: %s", model_dir, metrics)
    return model.score(features_df).select("antibody_id", "split", "score")
