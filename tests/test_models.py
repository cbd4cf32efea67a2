import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starforge.plans import models
from starforge.sources.tables import Tables


def test_segments_assign_each_customer_to_its_nearest_center(spark, sf001, duck_sf001):
    seg = models.spend_segments(models.customer_spend_features(Tables(spark, sf001))).collect()
    customers = duck_sf001.execute("SELECT count(*) FROM src_customer").fetchone()[0]
    assert len(seg) == customers and len({r.c_custkey for r in seg}) == customers
    labels = np.array([r.segment for r in seg])
    x = np.array([r.scaled for r in seg])
    assert set(labels) <= set(range(models.SEGMENTS))
    centers = np.array([x[labels == s].mean(axis=0) for s in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() >= 0.98
    sse = sum(((x[labels == s] - centers[i]) ** 2).sum() for i, s in enumerate(sorted(set(labels))))
    assert sse < ((x - x.mean(axis=0)) ** 2).sum() * 0.6
    means = [np.mean([float(r.revenue) for r in seg if r.segment == s]) for s in sorted(set(labels))]
    assert means == sorted(means)


def test_classifier_beats_majority_on_held_out_orders(spark, sf001):
    t = Tables(spark, sf001)
    examples = models.late_delivery_examples(t)
    model = models.train_late_delivery(examples)
    scored = models.score_late_delivery(model, examples).collect()
    y = np.array([r.late for r in scored])
    p = np.array([r.probability for r in scored])
    pred = np.array([r.prediction for r in scored])
    assert len(y) > 100
    majority = max(y.mean(), 1 - y.mean())
    assert (pred == y).mean() > majority + 0.1
    pos, neg = p[y == 1], p[y == 0]
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.9
    train_keys = {r.l_orderkey for r in examples.where("NOT held_out").select("l_orderkey").collect()}
    assert not train_keys & {r.l_orderkey for r in scored}


def test_classifier_scores_in_a_session_that_observed_a_query(spark, sf0001):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get == {"n": 3}
    scored = models.late_delivery_classifier(spark, sf0001).collect()
    assert scored and all(0 <= r.probability <= 1 for r in scored)


def test_models_work_out_their_input_once(spark, sf0001, monkeypatch):
    read = []
    for name in ("customer_spend_features", "late_delivery_examples"):
        make = getattr(models, name)
        monkeypatch.setattr(models, name, lambda t, make=make: read.append(make(t)) or read[-1])
    seen = []
    for name in ("spend_segments", "train_late_delivery"):
        use = getattr(models, name)
        monkeypatch.setattr(models, name, lambda rows, use=use: seen.append(rows) or use(rows))
    models.customer_spend_segments(spark, sf0001)
    models.late_delivery_classifier(spark, sf0001)
    for rows, source in zip(seen, read, strict=True):
        # What the model reads is stored, not joined anew from the order lines.
        assert rows.dtypes == source.dtypes and rows.count() == source.count()
        assert not any("src_lineitem" in file for file in rows.inputFiles())
