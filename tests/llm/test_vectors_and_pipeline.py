"""Near-duplicate vectors against a full comparison, and the pipeline on odd documents."""

import numpy as np

import corpus_pipeline
from cardwatch.llm import near_vectors


def test_vector_groups_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 100)
    draw = np.random.default_rng(8)
    centers = draw.normal(size=(12, 16))
    points = np.concatenate([centers[draw.integers(0, 12, 500)] + draw.normal(size=(500, 16)) * 0.25, np.repeat(centers[:1], 40, 0)])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    schema = "vec_id long, embedding array<double>, id int, copies string"
    frame = spark.createDataFrame([(*r, None, None) for r in rows], schema)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    labels = np.arange(len(points))
    for _ in range(len(points)):
        new = np.array([labels[row].min() for row in near])
        if (new == labels).all():
            break
        labels = new
    found = {r["id"]: r for r in near_vectors.group_near_vectors(frame, "vec_id", "embedding").collect()}
    assert [found[i]["n_links"] for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i]["component"] for i in range(len(points))] == labels.tolist()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))
    assert near_vectors.group_near_vectors(frame.limit(0), "vec_id", "embedding").count() == 0


def test_block_pairs_are_dealt_by_their_names(spark):
    # A random deal differs when a task runs again on rows in another order.
    rows = [(i, 1, [float(i), 1.0]) for i in range(10)]
    classes = spark.createDataFrame(rows, "id long, copies long, vector array<double>")
    plan = near_vectors._block_links(classes, 0.95)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    deals = [at for at, line in enumerate(plan) if "Repartition" in line]
    assert not any("rand(" in line for line in plan) and all("number" in plan[at] for at in deals)
    # Each side's blocks are dealt below the join; the pairs above it are not shuffled.
    join = next(at for at, line in enumerate(plan) if "Join" in line)
    assert len(deals) == 2 and min(deals) > join


def test_pipeline_keeps_columns_and_handles_odd_rows(spark, odd_docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(5, 0), (8, 1), (None, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, str(tmp_path))
            assert after.columns == docs.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).columns[0] == "doc_id"
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, odd_docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {None, 0, 1, 2, 3, 4, 5, 8, 9, 10}
    assert kept.count() == 10


def test_one_row_stays_of_each_group_whatever_its_ids(spark, tmp_path):
    # Made-up texts: a repeated row, a copy without an id, and another text that shares the id of a copy.
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one), (1, one), (None, one), (2, one), (2, two), (None, three), (None, three), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    for source in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        kept = [tuple(row) for row in stage(spark, source, str(tmp_path)).collect()]
        assert sorted(kept, key=str) == sorted([(1, one), (2, two), (None, three), (3, None), (4, "")], key=str)
