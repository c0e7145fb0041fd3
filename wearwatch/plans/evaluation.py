"""Evaluation jobs on the held-out bearings with stand-in scores.

Stand-in scores (see :mod:`wearwatch.functions.scores`) make every evaluation answer fixed,
so the ranking, stage and gating logic can be checked exactly without a trained model.
Each job takes (spark, data_dir), reads the tables of ``data_dir`` and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.scores import RISK_THRESHOLD, standin_feature, standin_score, standin_score_for_mod
from wearwatch.operators import metrics
from wearwatch.operators.labels import anomaly_count as count_anomalies
from wearwatch.operators.labels import holdout_set as build_holdout
from wearwatch.operators.versions import promotion_gate, select_versions
from wearwatch.plans.features import HOLDOUT_CTE
from wearwatch.session import scratch_path
from wearwatch.sources.tables import Tables

DEFAULT_VERSION = 3
K_FRAC = 0.10


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled causal features of the held-out bearings."""
    t = Tables(spark, data_dir)
    return build_holdout(t.readings(), t.labels(), t.devices())


def standin_holdout(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                    ) -> DataFrame:
    """Holdout rows with the stand-in ``score`` of ``version``."""
    return holdout(spark, data_dir).withColumn(
        "score", standin_score(F.col(standin_feature(version))))


def holdout_recall_standin(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                           ) -> DataFrame:
    """rows, k, anomalies, caught and recall_at_10pct of a stand-in version on the holdout."""
    rec = metrics.recall_at_k(standin_holdout(spark, data_dir, version), k_frac=K_FRAC,
                              recall_col="recall_at_10pct")
    return rec


def recall_at_k(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION,
                k_frac: float = K_FRAC) -> DataFrame:
    """rows, k, anomalies, caught and recall at ``k_frac`` for a stand-in version."""
    return metrics.recall_at_k(standin_holdout(spark, data_dir, version), k_frac=k_frac)


def recall_per_device(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                      ) -> DataFrame:
    """Recall at 10% per held-out bearing, each ranking only its own rows."""
    return metrics.recall_at_k(standin_holdout(spark, data_dir, version), k_frac=K_FRAC,
                               group_cols=["device_id"], recall_col="recall_at_10pct")


def recall_by_sensor_channel(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                             ) -> DataFrame:
    """Recall at 10% of the holdout by sensor channel, ranked together and alone.

    Temperature readings are scored like vibration ones; this shows what they displace.
    """
    # A repeated reading_id must not repeat holdout rows.
    channels = Tables(spark, data_dir).readings().groupBy("reading_id").agg(
        F.min(F.lower(F.trim("sensor_type"))).alias("channel"))
    scored = standin_holdout(spark, data_dir, version).join(channels, "reading_id", "left")
    return metrics.recall_by_channel(scored, k_frac=K_FRAC)


def recall_by_life_stage(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                         ) -> DataFrame:
    """rows, anomalies and recall at 10% for the early, mid and late thirds of the holdout."""
    return metrics.recall_by_life_stage(standin_holdout(spark, data_dir, version),
                                        k_frac=K_FRAC)


def recall_by_life_stage_per_device(spark: SparkSession, data_dir: str,
                                    version: int = DEFAULT_VERSION) -> DataFrame:
    """The life-stage report computed inside each held-out bearing's own series."""
    return metrics.recall_by_life_stage(
        standin_holdout(spark, data_dir, version), k_frac=K_FRAC, group_cols=["device_id"],
        stage_order=("timestamp", "reading_id", "label"))


def life_stage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and anomalies per life-stage third of every held-out bearing."""
    h = holdout(spark, data_dir)
    staged = metrics.stages_only(h, ["timestamp", "reading_id", "label"], ["device_id"])
    sizes = staged.groupBy("device_id", "stage").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("anomalies"))
    keys = h.select("device_id").distinct()
    return metrics.complete_stages(sizes, keys, {"rows": 0, "anomalies": 0}) \
        .select("device_id", "stage", "rows", "anomalies")


def top_fraction(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION,
                 k_frac: float = K_FRAC) -> DataFrame:
    """The riskiest ``k_frac`` of held-out readings by stand-in score; exactly k rows."""
    top = metrics.top_fraction(standin_holdout(spark, data_dir, version), k_frac=k_frac)
    return top.select("rank", "reading_id", "device_id", "timestamp", "score", "label")


def score_histogram(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                    ) -> DataFrame:
    """40 equal-width bins of holdout stand-in scores per class."""
    return metrics.score_histogram(standin_holdout(spark, data_dir, version))


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows and test_anomaly_count of the holdout."""
    return count_anomalies(holdout(spark, data_dir))


def approx_recall_at_k(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                       ) -> DataFrame:
    """Recall at 10% using an approximate score cut-off instead of an exact ranking."""
    return metrics.approx_recall_at_k(standin_holdout(spark, data_dir, version), k_frac=K_FRAC)


def approx_top_fraction(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
                        ) -> DataFrame:
    """Held-out rows at or above an approximate 90th-percentile stand-in score."""
    rows = metrics.approx_top_fraction(standin_holdout(spark, data_dir, version), k_frac=K_FRAC)
    return rows.select("reading_id", "device_id", "timestamp", "score", "label")


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: versions ascending, latest and previous."""
    return select_versions(Tables(spark, data_dir).model_versions())


def _needed_mods(listing: DataFrame, cols) -> list[int]:
    """Distinct version mod 3 values among ``cols`` of a registry listing (at most three)."""
    mods = set()
    for c in cols:
        for row in listing.select((F.col(c) % 3).alias("m")).where(F.col("m").isNotNull()) \
                .distinct().collect():
            mods.add(int(row.m))
    return sorted(mods)


def _scored_by_mod(h: DataFrame, mods: list[int]) -> DataFrame:
    """Holdout rows repeated once per needed stand-in family, with ``_mod`` and ``score``."""
    if not mods:
        mods = [DEFAULT_VERSION % 3]
    tagged = h.withColumn("_mod", F.explode(F.array(*[F.lit(m) for m in mods])))
    return tagged.withColumn("score", standin_score_for_mod(F.col("_mod")))


def promotion_gate_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate every model's latest version against the floor and its predecessor.

    Stand-in scores depend on a version only through version mod 3, so the holdout is
    ranked once per needed family rather than once per version.
    """
    listing = versions(spark, data_dir)
    mods = _needed_mods(listing, ["latest", "previous"])
    rec = metrics.recall_at_k(_scored_by_mod(holdout(spark, data_dir), mods), k_frac=K_FRAC,
                              group_cols=["_mod"])
    needed = (listing.select("model_name", F.explode(F.array("latest", "previous")).alias("version"))
              .where(F.col("version").isNotNull()).distinct())
    recalls = needed.join(rec.select("_mod", "recall"), (F.col("version") % 3) == F.col("_mod"))
    return promotion_gate(listing, recalls.select("model_name", "version", "recall")) \
        .orderBy("model_name")


def verdict_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms that the serving threshold would raise on held-out bearings, per listed version.

    Scores are stand-ins. alarms, caught (alarms that are anomalies), false_alarms, precision and
    recall; a ratio without a divisor is 0.
    """
    listed = Tables(spark, data_dir).model_versions().select(
        "model_name", F.col("version").cast("int").alias("version")).distinct()
    alarm = F.col("score") >= RISK_THRESHOLD
    counts = _scored_by_mod(holdout(spark, data_dir), [0, 1, 2]).groupBy("_mod").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("anomalies"),
        F.count_if(alarm).alias("alarms"), F.count_if(alarm & (F.col("label") == 1)).alias("caught"))
    found = (listed.join(counts, F.col("version") % 3 == F.col("_mod"), "left")
             .fillna(0, ["rows", "anomalies", "alarms", "caught"]))
    ratio = {name: F.coalesce(F.col("caught") / F.nullif(F.col(of), F.lit(0)), F.lit(0.0)).alias(name)
             for name, of in (("precision", "alarms"), ("recall", "anomalies"))}
    return found.select("model_name", "version", "rows", "anomalies", "alarms", "caught",
                        (F.col("alarms") - F.col("caught")).alias("false_alarms"), *ratio.values())


def evaluation_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-model report rows: overall and per-stage recall of the latest version."""
    listing = versions(spark, data_dir)
    mods = _needed_mods(listing, ["latest"])
    h = holdout(spark, data_dir)
    staged = metrics.stages_only(h, ["timestamp", "device_id", "reading_id", "label"])
    scored = _scored_by_mod(staged, mods)
    both = scored.withColumn("stage", F.explode(F.array(F.lit("overall"), F.col("stage"))))
    rec = metrics.recall_at_k(both, k_frac=K_FRAC, group_cols=["_mod", "stage"],
                              recall_col="recall_at_10pct")
    stage_rows = (listing.select("model_name", "versions", "latest",
                                 (F.col("latest") % 3).alias("_mod"),
                                 F.explode(F.array(*[F.lit(s) for s in
                                                     ("overall",) + metrics.STAGES])).alias("stage")))
    out = stage_rows.join(rec.select("_mod", "stage", "rows", "anomalies", "recall_at_10pct"),
                          ["_mod", "stage"], "left").fillna(
        {"rows": 0, "anomalies": 0, "recall_at_10pct": 0.0})
    floor_ok = F.when(F.col("stage") == "overall", F.col("recall_at_10pct") >= F.lit(0.90))
    order = (F.when(F.col("stage") == "overall", 0).when(F.col("stage") == "early", 1)
             .when(F.col("stage") == "mid", 2).otherwise(3))
    return out.select("model_name", F.col("latest").alias("version"), "versions", "stage",
                      "rows", "anomalies", "recall_at_10pct",
                      floor_ok.alias("floor_passed")).orderBy("model_name", order)


def evaluation_report_standin(spark: SparkSession, data_dir: str,
                              output_path: str | None = None) -> DataFrame:
    """Write the stand-in evaluation report table and return it as stored."""
    path = output_path or scratch_path(spark, "evaluation-report")
    evaluation_report_table(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# DuckDB statements of the same results, over views named after the tables.

def _standin_cte(version_mod_expr: str = "3 % 3") -> str:
    """Holdout rows with the stand-in score of the family selected by a mod-3 expression."""
    return HOLDOUT_CTE + f""",
scored AS (
  SELECT *, x / (x + 0.15) AS score FROM (
    SELECT *, CASE WHEN isnan(f) THEN 0.0 ELSE coalesce(least(1e300, greatest(0.0, round(f + 1e-11, 6))), 0.0) END AS x FROM (
      SELECT *, CASE {version_mod_expr} WHEN 1 THEN rolling_mean_1h WHEN 2 THEN rolling_std_1h
                ELSE deviation_from_baseline END AS f
      FROM holdout)))"""


SCORED_V3_CTE = _standin_cte()

RANKED_V3_CTE = SCORED_V3_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, device_id, "timestamp", reading_id, label)
            AS rk,
         count(*) OVER () AS n
  FROM scored)"""

HOLDOUT_RECALL_STANDIN_SQL = "WITH " + RANKED_V3_CTE + """
SELECT count(*) AS rows, greatest(1, floor(count(*) * 0.10))::BIGINT AS k,
       coalesce(sum(label), 0)::BIGINT AS anomalies,
       coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))), 0)::BIGINT AS caught,
       CASE WHEN sum(label) > 0 THEN
         coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))), 0) / sum(label)
       ELSE 0.0 END AS recall_at_10pct
FROM ranked
"""

RECALL_AT_K_SQL = (HOLDOUT_RECALL_STANDIN_SQL
                   .replace("AS recall_at_10pct", "AS recall"))

RECALL_BY_SENSOR_CHANNEL_SQL = "WITH " + RANKED_V3_CTE + """,
c AS (
  SELECT ranked.*, r.channel
  FROM ranked LEFT JOIN (SELECT reading_id, min(lower(trim(sensor_type, ' '))) AS channel
                         FROM readings GROUP BY reading_id) r USING (reading_id)),
own AS (
  SELECT *, row_number() OVER (PARTITION BY channel
                               ORDER BY score DESC, device_id, "timestamp", reading_id, label) AS own_rk,
         count(*) OVER (PARTITION BY channel) AS own_n
  FROM c),
sums AS (
  SELECT channel, count(*) AS rows, sum(label)::BIGINT AS anomalies,
         count(*) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))) AS flagged,
         coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))), 0)::BIGINT AS caught,
         coalesce(sum(label) FILTER (WHERE own_rk <= greatest(1, floor(own_n * 0.10))), 0) AS alone
  FROM own GROUP BY channel)
SELECT channel, rows, anomalies, flagged, caught,
       CASE WHEN anomalies > 0 THEN caught / anomalies ELSE 0.0 END AS recall_at_10pct,
       CASE WHEN anomalies > 0 THEN alone / anomalies ELSE 0.0 END AS recall_alone
FROM sums
"""

TOP_FRACTION_SQL = "WITH " + RANKED_V3_CTE + """
SELECT rk AS rank, reading_id, device_id, "timestamp", score, label
FROM ranked WHERE rk <= greatest(1, floor(n * 0.10))
"""

RECALL_PER_DEVICE_SQL = "WITH " + SCORED_V3_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id
                               ORDER BY score DESC, "timestamp", reading_id, label) AS rk,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM scored)
SELECT device_id, count(*) AS rows, greatest(1, floor(count(*) * 0.10))::BIGINT AS k,
       sum(label)::BIGINT AS anomalies,
       coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))), 0)::BIGINT AS caught,
       CASE WHEN sum(label) > 0 THEN
         coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))), 0) / sum(label)
       ELSE 0.0 END AS recall_at_10pct
FROM ranked GROUP BY device_id
"""

_STAGE_CASE = ("CASE WHEN 3 * i <= n - 1 THEN 'early' WHEN 3 * i <= 2 * (n - 1) THEN 'mid' "
               "ELSE 'late' END")

RECALL_BY_LIFE_STAGE_SQL = "WITH " + SCORED_V3_CTE + f""",
pos AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", device_id, reading_id, label) - 1 AS i,
         count(*) OVER () AS n
  FROM scored),
staged AS (SELECT *, {_STAGE_CASE} AS stage FROM pos),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stage
                               ORDER BY score DESC, device_id, "timestamp", reading_id, label)
            AS rk,
         count(*) OVER (PARTITION BY stage) AS sn
  FROM staged),
agg AS (
  SELECT stage, count(*) AS rows, sum(label)::BIGINT AS anomalies,
         CASE WHEN sum(label) > 0 THEN
           coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(sn * 0.10))), 0) / sum(label)
         ELSE 0.0 END AS recall_at_10pct
  FROM ranked GROUP BY stage),
names AS (SELECT * FROM (VALUES ('early', 0), ('mid', 1), ('late', 2)) t(stage, o))
SELECT names.stage, coalesce(rows, 0) AS rows, coalesce(anomalies, 0) AS anomalies,
       coalesce(recall_at_10pct, 0.0) AS recall_at_10pct
FROM names LEFT JOIN agg USING (stage) ORDER BY o
"""

RECALL_BY_LIFE_STAGE_PER_DEVICE_SQL = "WITH " + SCORED_V3_CTE + f""",
pos AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", reading_id, label) - 1
            AS i,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM scored),
staged AS (SELECT *, {_STAGE_CASE} AS stage FROM pos),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, stage
                               ORDER BY score DESC, "timestamp", reading_id, label) AS rk,
         count(*) OVER (PARTITION BY device_id, stage) AS sn
  FROM staged),
agg AS (
  SELECT device_id, stage, count(*) AS rows, sum(label)::BIGINT AS anomalies,
         CASE WHEN sum(label) > 0 THEN
           coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(sn * 0.10))), 0) / sum(label)
         ELSE 0.0 END AS recall_at_10pct
  FROM ranked GROUP BY device_id, stage),
grid AS (SELECT device_id, unnest(['early', 'mid', 'late']) AS stage
         FROM (SELECT DISTINCT device_id FROM scored))
SELECT grid.device_id, grid.stage, coalesce(rows, 0) AS rows,
       coalesce(anomalies, 0) AS anomalies, coalesce(recall_at_10pct, 0.0) AS recall_at_10pct
FROM grid LEFT JOIN agg USING (device_id, stage)
"""

LIFE_STAGE_SIZES_SQL = "WITH " + HOLDOUT_CTE + f""",
pos AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", reading_id, label) - 1
            AS i,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM holdout),
staged AS (SELECT *, {_STAGE_CASE} AS stage FROM pos),
agg AS (SELECT device_id, stage, count(*) AS rows, sum(label)::BIGINT AS anomalies
        FROM staged GROUP BY ALL),
grid AS (SELECT device_id, unnest(['early', 'mid', 'late']) AS stage
         FROM (SELECT DISTINCT device_id FROM holdout))
SELECT grid.device_id, grid.stage, coalesce(rows, 0) AS rows,
       coalesce(anomalies, 0) AS anomalies
FROM grid LEFT JOIN agg USING (device_id, stage)
"""

ANOMALY_COUNT_SQL = "WITH " + HOLDOUT_CTE + """
SELECT count(*) AS rows, coalesce(sum(label), 0)::BIGINT AS test_anomaly_count FROM holdout
"""

SCORE_HISTOGRAM_SQL = "WITH " + SCORED_V3_CTE + """,
rng AS (
  SELECT label, CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
         CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
  FROM scored GROUP BY label),
numbered AS (SELECT label, lo, hi, unnest(range(1, 41)) AS b FROM rng),
bins AS (
  SELECT label, b, lo + (b - 1) * ((hi - lo) / 40.0) AS lower, lo + b * ((hi - lo) / 40.0) AS upper
  FROM numbered)
SELECT bins.label, bins.b AS bin, lower, upper,
       (SELECT count(*) FROM scored s WHERE s.label = bins.label AND s.score >= bins.lower
          AND (s.score < bins.upper OR bins.b = 40)) AS rows
FROM bins
"""

SELECT_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT model_name, version::INTEGER AS version FROM model_versions)
SELECT model_name, list(version ORDER BY version) AS versions, max(version) AS latest,
       CASE WHEN count(*) >= 2 THEN list(version ORDER BY version)[-2] END AS previous
FROM v GROUP BY model_name
"""

_RECALL_BY_MOD_CTE = HOLDOUT_CTE + """,
fam AS (SELECT *, unnest([0, 1, 2]) AS m FROM holdout),
scored AS (
  SELECT *, x / (x + 0.15) AS score FROM (
    SELECT *, CASE WHEN isnan(f) THEN 0.0 ELSE coalesce(least(1e300, greatest(0.0, round(f + 1e-11, 6))), 0.0) END AS x FROM (
      SELECT *, CASE m WHEN 1 THEN rolling_mean_1h WHEN 2 THEN rolling_std_1h
                ELSE deviation_from_baseline END AS f
      FROM fam))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m
                               ORDER BY score DESC, device_id, "timestamp", reading_id, label)
            AS rk,
         count(*) OVER (PARTITION BY m) AS n
  FROM scored),
rec AS (
  SELECT m, CASE WHEN sum(label) > 0 THEN
           coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(n * 0.10))), 0) / sum(label)
         ELSE 0.0 END AS recall
  FROM ranked GROUP BY m),
vv AS (SELECT DISTINCT model_name, version::INTEGER AS v FROM model_versions),
lagged AS (
  SELECT model_name, v, lag(v) OVER (PARTITION BY model_name ORDER BY v) AS prev,
         row_number() OVER (PARTITION BY model_name ORDER BY v DESC) AS newest
  FROM vv),
vers AS (SELECT model_name, v AS latest, prev AS previous FROM lagged WHERE newest = 1)"""

PROMOTION_GATE_STANDIN_SQL = "WITH " + _RECALL_BY_MOD_CTE + """
SELECT vers.model_name, latest AS latest_version, previous AS previous_version,
       rl.recall AS latest_recall, rp.recall AS previous_recall,
       CASE WHEN rl.recall < 0.90 THEN 'floor'
            WHEN previous IS NOT NULL AND rl.recall < rp.recall THEN 'regression'
            ELSE 'pass' END AS status
FROM vers JOIN rec rl ON rl.m = latest % 3 LEFT JOIN rec rp ON rp.m = previous % 3
"""

EVALUATION_REPORT_STANDIN_SQL = "WITH " + HOLDOUT_CTE + f""",
pos AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", device_id, reading_id, label) - 1 AS i,
         count(*) OVER () AS n
  FROM holdout),
staged AS (SELECT *, {_STAGE_CASE} AS stage FROM pos),
both_stages AS (SELECT *, 'overall' AS st FROM staged UNION ALL SELECT *, stage AS st FROM staged),
fam AS (SELECT *, unnest([0, 1, 2]) AS m FROM both_stages),
scored AS (
  SELECT *, x / (x + 0.15) AS score FROM (
    SELECT *, CASE WHEN isnan(f) THEN 0.0 ELSE coalesce(least(1e300, greatest(0.0, round(f + 1e-11, 6))), 0.0) END AS x FROM (
      SELECT *, CASE m WHEN 1 THEN rolling_mean_1h WHEN 2 THEN rolling_std_1h
                ELSE deviation_from_baseline END AS f
      FROM fam))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m, st
                               ORDER BY score DESC, device_id, "timestamp", reading_id, label)
            AS rk,
         count(*) OVER (PARTITION BY m, st) AS sn
  FROM scored),
rec AS (
  SELECT m, st, count(*) AS rows, sum(label)::BIGINT AS anomalies,
         CASE WHEN sum(label) > 0 THEN
           coalesce(sum(label) FILTER (WHERE rk <= greatest(1, floor(sn * 0.10))), 0) / sum(label)
         ELSE 0.0 END AS r
  FROM ranked GROUP BY m, st),
vv AS (SELECT DISTINCT model_name, version::INTEGER AS v FROM model_versions),
vers AS (SELECT model_name, list(v ORDER BY v) AS versions, max(v) AS latest
         FROM vv GROUP BY model_name),
grid AS (SELECT model_name, versions, latest, unnest(['overall', 'early', 'mid', 'late']) AS st
         FROM vers)
SELECT grid.model_name, latest AS version, versions, grid.st AS stage,
       coalesce(rec.rows, 0) AS rows, coalesce(rec.anomalies, 0) AS anomalies,
       coalesce(rec.r, 0.0) AS recall_at_10pct,
       CASE WHEN grid.st = 'overall' THEN coalesce(rec.r, 0.0) >= 0.90 END AS floor_passed
FROM grid LEFT JOIN rec ON rec.m = grid.latest % 3 AND rec.st = grid.st
"""

VERDICT_QUALITY_BY_VERSION_SQL = "WITH " + HOLDOUT_CTE + """,
features AS (
  SELECT label, u.m, CASE WHEN isnan(u.f) THEN 0.0 ELSE coalesce(least(1e300, greatest(0.0, round(u.f + 1e-11, 6))), 0.0) END AS x
  FROM holdout, LATERAL (VALUES (1, rolling_mean_1h), (2, rolling_std_1h),
                                (0, deviation_from_baseline)) u(m, f)),
counts AS (
  SELECT m, count(*) AS rows, sum(label)::BIGINT AS anomalies,
         count(*) FILTER (WHERE x / (x + 0.15) >= 0.5) AS alarms,
         count(*) FILTER (WHERE x / (x + 0.15) >= 0.5 AND label = 1) AS caught
  FROM features GROUP BY m),
listed AS (SELECT DISTINCT model_name, version::INTEGER AS version FROM model_versions)
SELECT model_name, version, rows, anomalies, alarms, caught, alarms - caught AS false_alarms,
       CASE WHEN alarms > 0 THEN caught / alarms ELSE 0.0 END AS precision,
       CASE WHEN anomalies > 0 THEN caught / anomalies ELSE 0.0 END AS recall
FROM listed JOIN counts ON counts.m = version % 3
"""
