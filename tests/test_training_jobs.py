"""Training jobs on the sf0.01 tables, judged by their own properties."""

import glob
import math
import os

import numpy as np
import pytest
from roadcast.plans import modeling
from roadcast.sources import model_store


def _loss(weights, intercepts, rows):
    w, b = np.array(weights), np.array(intercepts)
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    m = x @ w.T + b
    top = m.max(axis=1)
    return float(np.mean(np.log(np.exp(m - top[:, None]).sum(axis=1)) + top - m[np.arange(len(y)), y]))


def test_training_run_publishes_saved_models(spark, sf001, scratch):
    out = modeling.train_target_models(spark, sf001, root=scratch).collect()
    assert out
    for r in out:
        assert r.published == (r.accuracy is not None and r.accuracy > 0.6)
        assert (r.model_uri is not None) == r.published
    current = {r.target_id: r.model_uri for r in modeling.current_model_registry(spark, sf001).collect()}
    current |= {r.target_id: r.model_uri for r in out if r.published}
    saved = model_store.load_current_models(spark, model_store.models_dir(scratch), model_store.registry_dir(scratch))
    assert sorted((r.target_id, r.model_uri) for r in saved.collect()) == sorted(current.items())
    report_files = glob.glob(os.path.join(scratch, "report", "target_id=*", "*.txt"))
    assert len(report_files) == len(out)
