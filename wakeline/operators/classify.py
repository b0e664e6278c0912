"""Learning from analyst verdicts: is a close vessel pair genuine or a data artefact?"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.pair_stats import vessel_pair_encounters

FEATURES = ("f_track", "f_raw", "f_pairs", "f_close", "f_span")


def pair_features(pairs: DataFrame, tracks: DataFrame, positions: DataFrame) -> DataFrame:
    """Per vessel pair: the evidence an analyst weighs.

    An artefact typically involves an id seen once or twice (a copied or
    mistyped position on another vessel's track): the smaller side's cleaned and
    raw report counts carry that. Pair count, closest distance and duration
    describe the encounter itself.
    """
    summary = vessel_pair_encounters(pairs)
    clean_n = tracks.groupBy("mmsi").agg(F.count(F.lit(1)).alias("_n"))
    raw_n = positions.groupBy("mmsi").agg(F.count(F.lit(1)).alias("_r"))
    s = summary.join(clean_n.withColumnRenamed("mmsi", "mmsi_a").withColumnRenamed("_n", "_na"), "mmsi_a", "left")
    s = s.join(clean_n.withColumnRenamed("mmsi", "mmsi_b").withColumnRenamed("_n", "_nb"), "mmsi_b", "left")
    s = s.join(raw_n.withColumnRenamed("mmsi", "mmsi_a").withColumnRenamed("_r", "_ra"), "mmsi_a", "left")
    s = s.join(raw_n.withColumnRenamed("mmsi", "mmsi_b").withColumnRenamed("_r", "_rb"), "mmsi_b", "left")
    span = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    return s.select(
        "mmsi_a",
        "mmsi_b",
        F.log1p(F.least(F.coalesce("_na", F.lit(0)), F.coalesce("_nb", F.lit(0)))).alias("f_track"),
        F.log1p(F.least(F.coalesce("_ra", F.lit(0)), F.coalesce("_rb", F.lit(0)))).alias("f_raw"),
        F.log1p("pair_count").alias("f_pairs"),
        F.log1p("min_distance_meters").alias("f_close"),
        F.log1p(span).alias("f_span"),
    )


def labelled_pairs(consensus: DataFrame, pairs: DataFrame, max_offset_s: int = 120) -> DataFrame:
    """Reviewed encounters with a genuine/artefact consensus, matched to the pairs they describe."""
    labels = consensus.where(F.col("consensus").isin("genuine", "artefact")).select(
        "mmsi_a", "mmsi_b", "event_time", (F.col("consensus") == "artefact").cast("double").alias("label")
    )
    times = pairs.select("mmsi_a", "mmsi_b", "event_timestamp")
    near = F.abs(F.unix_seconds("event_time") - F.unix_seconds("event_timestamp")) <= max_offset_s
    matched = labels.join(times, ["mmsi_a", "mmsi_b"]).where(near)
    return matched.select("mmsi_a", "mmsi_b", "event_time", "label").distinct()


def artefact_scores(features: DataFrame, labelled: DataFrame) -> DataFrame:
    """Fit a logistic regression on the labelled pairs and score every pair: ``p_artefact``."""
    train = labelled.join(features, ["mmsi_a", "mmsi_b"])
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
        ]
    ).fit(train)
    scored = model.transform(features)
    return scored.select("mmsi_a", "mmsi_b", vector_to_array("probability")[1].alias("p_artefact"))


# ---- ship type from movement -----------------------------------------------------------------

MOVEMENT_FEATURES = ("m_sog_mean", "m_sog_median", "m_sog_high", "m_sog_sd", "m_reports_per_day", "m_lat_span", "m_lon_span")
FOLDS = 5


def reported_types(positions: DataFrame) -> DataFrame:
    """Every vessel with its most frequent ship type text, of several the smallest; NULL if it never reports one."""
    told = F.when(~F.col("ship_type").isin("", "Undefined"), F.col("ship_type"))
    counts = positions.groupBy("mmsi", told.alias("_type")).agg(F.count(F.lit(1)).alias("_k"))
    best = F.min(F.when(F.col("_type").isNotNull(), F.struct((-F.col("_k")).alias("k"), F.col("_type").alias("type"))))
    return counts.groupBy("mmsi").agg(best.alias("_best")).select("mmsi", F.col("_best.type").alias("reported_type"))


def movement_features(tracks: DataFrame, positions: DataFrame) -> DataFrame:
    """Every vessel of ``positions``: how it moves on its cleaned track (speeds, activity, range), and the ship type it reports."""
    from wakeline.functions.timeparts import utc_date

    per_vessel = tracks.groupBy("mmsi").agg(
        F.avg("sog").alias("m_sog_mean"),
        # AIS gives speeds to 0.1 knot, so that exact percentiles count few different values.
        F.percentile("sog", 0.5).alias("m_sog_median"),
        F.percentile("sog", 0.9).alias("m_sog_high"),
        F.stddev_pop("sog").alias("m_sog_sd"),
        (F.count(F.lit(1)) / F.count_distinct(utc_date("timestamp"))).alias("m_reports_per_day"),
        (F.max("latitude") - F.min("latitude")).alias("m_lat_span"),
        (F.max("longitude") - F.min("longitude")).alias("m_lon_span"),
    )
    out = reported_types(positions).join(per_vessel, "mmsi", "left").fillna(0.0, subset=list(MOVEMENT_FEATURES))
    return out.withColumn("_fold", F.pmod(F.xxhash64("mmsi"), F.lit(FOLDS)))


def ship_type_model(known: DataFrame, seed: int = 7):
    """A random forest from movement features to the reported ship type."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer

    return Pipeline(
        stages=[
            StringIndexer(inputCol="reported_type", outputCol="label", handleInvalid="keep"),
            VectorAssembler(inputCols=list(MOVEMENT_FEATURES), outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, seed=seed),
        ]
    ).fit(known)


def predict_ship_types(features: DataFrame) -> DataFrame:
    """Each vessel's reported type, and the type that its movement suggests.

    Vessels are dealt into groups, and each group's types are predicted by a model of the
    other groups alone. What a vessel reports of itself thus never influences its prediction.
    Where the other groups report no type, the type that most other vessels report is given.
    """
    known = features.where(F.col("reported_type").isNotNull())
    folds = [r[0] for r in known.select("_fold").distinct().collect()]
    most = known.groupBy("reported_type").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "reported_type").limit(2).collect()
    own = F.col("reported_type")
    usual = F.lit(None).cast("string")
    if most:
        first, second = most[0], most[-1]
        # Without the vessel itself, the second type may be the most common, or the only one.
        less = (first.n - 1, first.reported_type) if first.n > 1 else None
        swapped = len(most) > 1 and (less is None or (-less[0], less[1]) > (-second.n, second.reported_type))
        without = second.reported_type if swapped else first.reported_type if less else None
        usual = F.when(own == first.reported_type, F.lit(without)).otherwise(F.lit(first.reported_type))
    parts = []
    for fold in range(FOLDS):
        group = features.where(F.col("_fold") == fold)
        guess = usual
        if any(f != fold for f in folds):
            model = ship_type_model(known.where(F.col("_fold") != fold))
            names = F.array(*[F.lit(x) for x in model.stages[0].labels])
            group = model.transform(group)
            guess = F.get(names, F.col("prediction").cast("int"))
        parts.append(group.select("mmsi", "reported_type", F.coalesce(guess, usual).alias("predicted_type")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
