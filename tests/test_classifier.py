"""The artefact model agrees with analyst verdicts on the encounters they reviewed."""

from __future__ import annotations

from pyspark.sql import functions as F

from wakeline.jobs import analytics, voyages
from wakeline.operators import reviews
from wakeline.operators.classify import FOLDS, MOVEMENT_FEATURES, labelled_pairs, predict_ship_types
from wakeline.plans import encounters
from wakeline.sources.tables import read_positions, read_table


def test_agreement_with_reviews(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scores = analytics.encounter_artefact_classifier(spark, tables)
    assert scores.where((F.col("p_artefact") < 0) | (F.col("p_artefact") > 1)).count() == 0
    pairs = encounters.all_pairs(encounters.clean_tracks(read_positions(spark, tables)))
    assert scores.count() == pairs.select("mmsi_a", "mmsi_b").distinct().count()
    labels = labelled_pairs(reviews.review_label_consensus(read_table(spark, tables, "encounter_reviews")), pairs)
    judged = labels.join(scores, ["mmsi_a", "mmsi_b"]).withColumn("pred", (F.col("p_artefact") >= 0.5).cast("double"))
    rows = judged.collect()
    assert rows
    assert sum(r.pred == r.label for r in rows) >= 0.9 * len(rows)
    artefacts = [r for r in rows if r.label == 1.0]
    assert sum(r.pred == 1.0 for r in artefacts) >= 0.8 * len(artefacts)


def test_ship_types_follow_from_movement(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = voyages.ship_type_classifier(spark, tables).collect()
    assert len(rows) == len({r.mmsi for r in rows}) == read_table(spark, tables, "coastal_traffic").select("mmsi").distinct().count()
    typed = [r for r in rows if r.reported_type]
    assert len(typed) >= 100 and all(r.predicted_type for r in rows)
    assert sum(r.predicted_type == r.reported_type for r in typed) >= 0.9 * len(typed)


def test_own_type_does_not_influence_the_prediction(spark):
    schema = "mmsi bigint, reported_type string, _fold bigint, " + ", ".join(f"{c} double" for c in MOVEMENT_FEATURES)
    def row(mmsi, kind, speed, fold):
        return (mmsi, kind, fold, *[speed + mmsi / 100] * len(MOVEMENT_FEATURES))

    rows = [row(i, "Cargo" if i % 2 else "Tug", 14.0 if i % 2 else 5.0, i % FOLDS) for i in range(40)]
    guess = lambda rows: {r.mmsi: r.predicted_type for r in predict_ship_types(spark.createDataFrame(rows, schema)).collect()}
    assert guess([row(3, "Tug", 14.0, 3), *(r for r in rows if r[0] != 3)])[3] == guess(rows)[3] == "Cargo"
    # Few vessels: the type that most others report, or none.
    assert guess([row(1, "Cargo", 14.0, 0)]) == {1: None}
    assert guess([row(1, "Cargo", 14.0, 0), row(2, "Tug", 5.0, 0), row(3, None, 5.0, 0)]) == {1: "Tug", 2: "Cargo", 3: "Cargo"}
