"""Training, registration, gating and reporting jobs for the boosted-tree model.

The holdout is every reading of a position-4 bearing; positions 1-3 train. Features depend on
the readings of their own bearing only, so each set is computed from its own bearings. Training
reads a pinned dataset version, whose rows never change.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators import labels as lab
from wearwatch.operators import metrics
from wearwatch.operators import model as mdl
from wearwatch.operators.features import causal_features
from wearwatch.operators.versions import RECALL_FLOOR, promotion_gate, select_versions
from wearwatch.session import scratch_path
from wearwatch.sources.datasets import DATASET_NAME, DatasetVersion, publish_version
from wearwatch.sources.registry import ModelRegistry, RunMetrics, new_run_id
from wearwatch.sources.tables import Tables

MODEL_NAME = "bearing-risk"
K_FRAC = 0.10
RECORDED_PARAMS = ("n_estimators", "learning_rate", "positive_weight", "seed")


@dataclass
class TrainingRun:
    model: PipelineModel
    run_id: str
    holdout_rows: int
    test_anomaly_count: int
    recall_at_10pct: float
    training_rows: int
    training_anomalies: int
    model_version: int | None = None


def holdout_recall(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """rows, k, anomalies, caught and recall_at_10pct of a model's scores on a holdout."""
    scored = mdl.score(model, holdout, "score")
    return metrics.recall_at_k(scored, k_frac=K_FRAC, recall_col="recall_at_10pct")


def train_run(readings: DataFrame, labels: DataFrame, devices: DataFrame,
              params: mdl.BoostParams = mdl.BoostParams()) -> TrainingRun:
    """Fit on the training bearings and measure recall on the held-out ones."""
    training = lab.training_set(readings, labels, devices).persist()
    try:
        size = lab.anomaly_count(training).first()
        model = mdl.fit_classifier(training, params, cached=True)
    finally:
        training.unpersist()
    rec = holdout_recall(model, lab.holdout_set(readings, labels, devices)).first()
    return TrainingRun(model, new_run_id(), int(rec["rows"]), int(rec["anomalies"]),
                       float(rec["recall_at_10pct"]), size["rows"], size["test_anomaly_count"])


def register_run(spark: SparkSession, run: TrainingRun, registry_root: str,
                 params: mdl.BoostParams, model_name: str = MODEL_NAME,
                 dataset: DatasetVersion | None = None) -> TrainingRun:
    """Save the model as the next version and record the run's parameters and metrics.

    With ``dataset``, its version is recorded among the parameters.
    """
    registry = ModelRegistry(spark, registry_root)
    description = (f"boosted trees, {params.n_estimators} rounds, "
                   f"positive weight {params.positive_weight:g}")
    run.model_version = registry.register(run.model, model_name, run.run_id, description)
    chosen = params.as_dict()
    recorded = {k: chosen[k] for k in RECORDED_PARAMS}
    if dataset:
        recorded["dataset_version"] = dataset.version
    RunMetrics(spark, registry_root).record(
        run.run_id, recorded,
        {"recall_at_10pct": run.recall_at_10pct, "test_anomaly_count": run.test_anomaly_count})
    return run


def _tables(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.readings(), t.labels(), t.devices()


def pin_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> DatasetVersion:
    """Publish the readings and labels of ``data_dir`` as a new version, as they are now."""
    readings, labels, _ = _tables(spark, data_dir)
    root = root or scratch_path(spark, "datasets")
    number = publish_version(spark, root, DATASET_NAME,
                             {"readings": readings, "anomaly_labels": labels})
    return DatasetVersion(root, DATASET_NAME, number)


def train_and_register(spark: SparkSession, data_dir: str, registry_root: str,
                       params: mdl.BoostParams, dataset: DatasetVersion | None = None) -> TrainingRun:
    """Train on a pinned dataset version with the bearings of ``data_dir``; register the model.

    Without ``dataset`` the tables of ``data_dir`` are pinned first, so that fitting and
    measuring see the same rows.
    """
    pinned = dataset or pin_dataset(spark, data_dir)
    run = train_run(pinned.table(spark, "readings"), pinned.table(spark, "anomaly_labels"),
                    Tables(spark, data_dir).devices(), params)
    return register_run(spark, run, registry_root, params, dataset=dataset)


def train_holdout_model(spark: SparkSession, data_dir: str, registry_root: str | None = None,
                        n_estimators: int = 200, dataset: DatasetVersion | None = None) -> DataFrame:
    """Train, measure, register and record; one row with the new version and its metrics."""
    run = train_and_register(spark, data_dir, registry_root or scratch_path(spark, "registry"),
                             mdl.BoostParams(n_estimators=n_estimators), dataset)
    return spark.createDataFrame(
        [(run.model_version, run.holdout_rows, run.test_anomaly_count, run.recall_at_10pct)],
        "model_version int, holdout_rows bigint, test_anomaly_count bigint, "
        "recall_at_10pct double")


def train_on_pinned_datasets(spark: SparkSession, data_dir: str, registry_root: str,
                             datasets: list[DatasetVersion], n_estimators: int = 200) -> DataFrame:
    """Train, measure and register one model for each pinned dataset version; one row each.

    A run reads its own version only, so data published later never changes it. The models are
    fitted side by side and registered in the order of ``datasets``.
    """
    params, rows = mdl.BoostParams(n_estimators=n_estimators), []
    devices = Tables(spark, data_dir).devices()

    def fit(dataset: DatasetVersion) -> TrainingRun:
        return train_run(dataset.table(spark, "readings"), dataset.table(spark, "anomaly_labels"), devices, params)

    with ThreadPool(mdl.FITS_AT_ONCE) as pool:
        runs = pool.map(inheritable_thread_target(spark)(fit), datasets, chunksize=1)
    for dataset, run in zip(datasets, runs):
        register_run(spark, run, registry_root, params, dataset=dataset)
        rows.append((dataset.version, run.training_rows, run.training_anomalies, run.holdout_rows,
                     run.test_anomaly_count, run.recall_at_10pct, run.model_version))
    return spark.createDataFrame(
        rows, "dataset_version int, training_rows bigint, training_anomalies bigint, "
              "holdout_rows bigint, test_anomaly_count bigint, recall_at_10pct double, "
              "model_version int")


def cross_validate_bearings(spark: SparkSession, data_dir: str, n_estimators: int = 200
                            ) -> DataFrame:
    """Hold out the bearings of each mount position in turn and train on those of the others.

    Shows whether recall on unseen bearings holds for every position. Features are computed
    once for all runs. The runs share the cluster: each is a long row of small jobs, between
    which its executors would idle.
    """
    readings, labels, devices = _tables(spark, data_dir)
    positions = lab.HOLDOUT_POSITIONS + lab.TRAIN_POSITIONS
    labelled = (lab.devices_set(readings, labels, devices, positions)
                .join(devices.select("device_id", "position"), "device_id").persist())

    def run(position: int) -> tuple:
        model = mdl.fit_classifier(labelled.where(F.col("position") != position),
                                   mdl.BoostParams(n_estimators=n_estimators), cached=True)
        held_out = holdout_recall(model, labelled.where(F.col("position") == position)).first()
        return (position, total - held_out["rows"], held_out["rows"], held_out["anomalies"],
                held_out["recall_at_10pct"])

    try:
        total = labelled.count()
        with ThreadPool(len(positions)) as pool:
            rows = pool.map(inheritable_thread_target(spark)(run), sorted(positions))
    finally:
        labelled.unpersist()
    return spark.createDataFrame(
        rows, "held_out_position int, training_rows bigint, holdout_rows bigint, "
              "test_anomaly_count bigint, recall_at_10pct double")


def record_run_metrics(spark: SparkSession, data_dir: str, registry_root: str | None = None,
                       n_estimators: int = 200) -> DataFrame:
    """Train and register a model, then return the run's rows of the run-metrics table."""
    root = registry_root or scratch_path(spark, "registry")
    run = train_and_register(spark, data_dir, root, mdl.BoostParams(n_estimators=n_estimators))
    return RunMetrics(spark, root).table().where(F.col("run_id") == run.run_id)


def fit_training_bearings(spark: SparkSession, data_dir: str, *settings: mdl.BoostParams) -> list[PipelineModel]:
    """A model for each of ``settings``, fitted on the training bearings of ``data_dir``."""
    return mdl.fit_classifiers(lab.training_set(*_tables(spark, data_dir)), list(settings))


def train_classifier(spark: SparkSession, data_dir: str, n_estimators: int = 200) -> DataFrame:
    """Fit on the training bearings; positive-class probability of every holdout row."""
    model, = fit_training_bearings(spark, data_dir, mdl.BoostParams(n_estimators=n_estimators))
    return mdl.score(model, lab.holdout_set(*_tables(spark, data_dir))).select(
        "reading_id", "label", "probability")


def score_batch(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """Score every featurized reading with a fitted model."""
    return mdl.score(model, causal_features(Tables(spark, data_dir).readings())).select(
        "reading_id", "device_id", "timestamp", "probability")


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of each feature in a fitted model."""
    rows = [(i + 1, name, value) for i, (name, value) in enumerate(mdl.feature_importance(model))]
    return spark.createDataFrame(rows, "feature_order int, feature string, importance double")


def model_roundtrip(spark: SparkSession, data_dir: str, model: PipelineModel,
                    registry_root: str | None = None, model_name: str = MODEL_NAME) -> DataFrame:
    """Save a fitted model as the next version, load it back and score the holdout twice."""
    registry = ModelRegistry(spark, registry_root or scratch_path(spark, "registry"))
    version = registry.register(model, model_name)
    loaded = registry.load(model_name, version)
    before = mdl.score(model, lab.holdout_set(*_tables(spark, data_dir)), "score_before")
    after = mdl.score(loaded, before, "score_after")
    return after.select("reading_id", "score_before", "score_after")


def score_version(spark: SparkSession, data_dir: str, registry_root: str, version: int,
                  model_name: str = MODEL_NAME) -> DataFrame:
    """Recall at 10% of a registered version on the current holdout."""
    model = ModelRegistry(spark, registry_root).load(model_name, version)
    readings, labels, devices = _tables(spark, data_dir)
    rec = holdout_recall(model, lab.holdout_set(readings, labels, devices))
    return rec.select(F.lit(int(version)).alias("version"), "rows", "anomalies",
                      "recall_at_10pct")


def _scored_versions(registry: ModelRegistry, holdout: DataFrame, wanted) -> DataFrame:
    """Holdout rows scored by every (model_name, version) in ``wanted``, tagged with both.

    One scan of the holdout serves all versions: each adds a score to a row, which is then
    repeated for each of them.
    """
    scored, columns = holdout, [F.col(c) for c in holdout.columns]
    for n, (name, version) in enumerate(wanted):
        scored = mdl.score(registry.load(name, version), scored, f"_score{n}")
    versions = F.explode(F.array(*(
        F.struct(F.lit(name).alias("model_name"), F.lit(int(version)).alias("version"), F.col(f"_score{n}").alias("score"))
        for n, (name, version) in enumerate(wanted))))
    return scored.select(*columns, versions.alias("_by")).select("_by.model_name", "_by.version", *columns, "_by.score")


def gate_latest_model(spark: SparkSession, data_dir: str, registry_root: str,
                      floor: float = RECALL_FLOOR) -> DataFrame:
    """Re-score each registered model's latest and previous versions on the holdout.

    Returns one row per model: versions, both recalls, status ('pass', 'floor' or
    'regression') and blessed (status = 'pass').
    """
    registry = ModelRegistry(spark, registry_root)
    listing = select_versions(registry.listing())
    wanted = [(r.model_name, r.latest) for r in listing.collect()]
    wanted += [(r.model_name, r.previous) for r in listing.collect() if r.previous is not None]
    if not wanted:
        raise ValueError("the registry holds no model versions")
    readings, labels, devices = _tables(spark, data_dir)
    holdout = lab.holdout_set(readings, labels, devices).persist()
    recalls = metrics.recall_at_k(_scored_versions(registry, holdout, wanted), k_frac=K_FRAC,
                                  group_cols=["model_name", "version"])
    holdout.unpersist()
    out = promotion_gate(listing, recalls.select("model_name", "version", "recall"), floor)
    return out.withColumn("blessed", F.col("status") == "pass")


def evaluation_report(spark: SparkSession, data_dir: str, registry_root: str,
                      output_path: str | None = None) -> DataFrame:
    """Report each registered model's latest version: overall and per-stage recall.

    Writes two tables under ``output_path``: ``recall`` (overall and early, mid, late
    rows with the floor check on the overall row) and ``histogram`` (40 bins of scores
    per class). Returns the recall table as stored.
    """
    registry = ModelRegistry(spark, registry_root)
    listing = select_versions(registry.listing())
    wanted = [(r.model_name, r.latest) for r in listing.collect()]
    if not wanted:
        raise ValueError("the registry holds no model versions")
    readings, labels, devices = _tables(spark, data_dir)
    holdout = lab.holdout_set(readings, labels, devices)
    staged = metrics.stages_only(holdout, ["timestamp", "device_id", "reading_id", "label"])
    scored = _scored_versions(registry, staged, wanted).persist()
    both = scored.withColumn("stage", F.explode(F.array(F.lit("overall"), F.col("stage"))))
    rec = metrics.recall_at_k(both, k_frac=K_FRAC, group_cols=["model_name", "version", "stage"],
                              recall_col="recall_at_10pct")
    frame = listing.select("model_name", F.col("latest").alias("version"), "versions",
                           F.explode(F.array(*[F.lit(s) for s in ("overall",) + metrics.STAGES]))
                           .alias("stage"))
    order = (F.when(F.col("stage") == "overall", 0).when(F.col("stage") == "early", 1)
             .when(F.col("stage") == "mid", 2).otherwise(3))
    recall_table = (frame.join(rec, ["model_name", "version", "stage"], "left")
                    .fillna({"rows": 0, "anomalies": 0, "recall_at_10pct": 0.0})
                    .select("model_name", "version", "versions", "stage", "rows", "anomalies",
                            "recall_at_10pct",
                            F.when(F.col("stage") == "overall",
                                   F.col("recall_at_10pct") >= F.lit(RECALL_FLOOR))
                            .alias("floor_passed"))
                    .orderBy("model_name", order))
    hist_parts = [metrics.score_histogram(
        scored.where((F.col("model_name") == name) & (F.col("version") == version))).select(
        F.lit(name).alias("model_name"), F.lit(int(version)).alias("version"), "*")
        for name, version in wanted]
    hist_table = hist_parts[0]
    for part in hist_parts[1:]:
        hist_table = hist_table.unionByName(part)
    path = output_path or scratch_path(spark, "evaluation-report")
    recall_table.write.mode("errorifexists").parquet(f"{path}/recall")
    hist_table.write.mode("errorifexists").parquet(f"{path}/histogram")
    scored.unpersist()
    return spark.read.parquet(f"{path}/recall")
