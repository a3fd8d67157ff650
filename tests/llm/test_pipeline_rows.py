"""The pipeline's stages on rows that share an id or have none."""

import os
import random

import pytest

import corpus_pipeline
from roadcast.llm.rows import free_name

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_id int, own_id string, `a.b` string"


def _prose(seed, words=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioustrnl") for _ in range(r.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: four equal rows, rows without id of which two are too short, near copies, a null text."""
    same, near = _prose(1), _prose(2, 300)
    rows = [(7, same)] * 4 + [(None, _prose(3)), (None, "too short"), (None, "short too"), (8, near), (None, near + " end"), (9, None)]
    rows += [(7, _prose(4))] + [(i, _prose(i)) for i in range(20, 40)]
    return [(i, t, "en", f"s{n % 2}", len(t or ""), n, "x", "y") for n, (i, t) in enumerate(rows)]


def test_stages_decide_on_rows(spark, scratch, documents):
    docs = spark.createDataFrame(documents, SCHEMA).repartition(3)
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, name.replace(" ", "-"))
        docs.write.parquet(path)
        docs = stage(spark, spark.read.parquet(path), scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "mix_id", "own_id", "a.b"]
        rows = [tuple(r) for r in docs.collect()]
        assert set(rows) <= set(documents)
        counts[name] = [r[1] for r in rows]
    same, near, short = documents[0][1], documents[7][1], {"too short", "short too", None}
    assert not short & set(counts["quality rules"]) and counts["quality rules"].count(same) == 4
    assert counts["exact dedup"].count(same) == 1
    assert len([t for t in counts["n-gram Jaccard join"] if t.startswith(near)]) == 1
    assert len(set(counts["exact dedup"])) == len(counts["exact dedup"])
    mixed = counts["source mixing"]
    assert max(map(mixed.count, mixed)) <= 3 and set(mixed) <= set(counts["n-gram Jaccard join"])


def test_free_names():
    assert free_name("own_id", ["a", "OWN_ID", "own_id_"]) == "own_id__"
