"""Tests that each pipeline stage removes only the documents it targets."""

import random
import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_other_columns_preserved,
    corpus,
    edited,
    generate_random_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the pipeline's input tables and return their directory.

    Documents 0 to 199 are clean, 200 to 239 are toxic (with a made-up insult), 300 and 301 are duplicates,
    and 400 is contaminated with a benchmark item. The remaining rows are edge cases.
    """
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    clean_texts = [
        generate_random_text(rng, rng.randrange(100, 200), vocabulary=500)
        for _ in range(200)
    ]
    benchmark_text = generate_random_text(rng, 30)
    rows = [
        (doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        (200 + n, f"{generate_random_text(rng, 50, vocabulary=500)}. You zorblat.")
        for n in range(40)
    ]
    rows += [
        (300, clean_texts[0]),
        (301, edited(rng, clean_texts[1], 1)),
        rows[2],
        (400, f"{generate_random_text(rng, 90)} {edited(rng, benchmark_text, 1)}"),
    ]
    rows += [
        (500, None, None),
        (501, ""),
        (None, generate_random_text(rng, 100), None),
        (502, generate_random_text(rng, 100_000), "long"),
    ]
    with_colliding_columns(corpus(spark, rows)).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return path


def test_stages_are_chained_and_interrupted_run_resumes(
    spark, folder, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3])
    corpus_pipeline.run(spark, str(folder), str(tmp_path))
    (tmp_path / "mixing" / "1").mkdir(parents=True)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:3]] + stages[3:]
    )
    sharded_rows = corpus_pipeline.run(spark, str(folder), str(tmp_path)).collect()

    paths = [
        folder / "documents.parquet",
        *(max((tmp_path / name).iterdir()) for name, _ in stages[:4]),
    ]
    tables = [spark.read.parquet(str(path)) for path in paths]
    assert all(table.columns == tables[0].columns for table in tables)
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in table.collect()) for table in tables
    )
    assert raw - non_toxic == Counter(range(200, 240))
    assert non_toxic - deduplicated == Counter([2, 300, 301])
    assert deduplicated - decontaminated == Counter([400])
    assert set(mixed) == set(decontaminated) - {500, 501} and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in sharded_rows) == mixed
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert_other_columns_preserved(sharded_rows, ["shard", "slot"])
    assert {path.name for path in tmp_path.glob("sharding/1/*/")} == {
        f"shard={shard}" for shard in range(40)
    }


def test_input_or_setting_change_reruns_affected_and_downstream_stages(
    spark, folder, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []
    input_dir = shutil.copytree(folder, tmp_path / "inputs")
    output_dir = str(tmp_path / "output")

    def make_stub_stage(name: str):
        return lambda spark, docs, sf_dir: executed_stages.append(
            name
        ) or docs.selectExpr("doc_id", "0 AS shard", "0 AS slot")

    def run_and_get_executed_stages(root=input_dir) -> list[str]:
        executed_stages.clear()
        n_documents = spark.read.parquet(str(root / "documents.parquet")).count()
        assert corpus_pipeline.run(spark, str(root), output_dir).count() == n_documents
        return executed_stages

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_stub_stage(name)) for name in stage_names],
    )
    assert run_and_get_executed_stages() == stage_names
    assert run_and_get_executed_stages() == []
    for table, first_affected_stage in [
        ("benchmark", 2),
        ("labels", 0),
        ("documents", 0),
    ]:
        spark.read.parquet(f"{folder}/{table}.parquet").limit(1).write.parquet(
            f"{input_dir}/{table}.parquet", "append"
        )
        assert run_and_get_executed_stages() == stage_names[first_affected_stage:]
    monkeypatch.setitem(corpus_pipeline.SETTINGS["mixing"], "max_epochs", 3)
    assert run_and_get_executed_stages() == stage_names[3:]
    assert run_and_get_executed_stages(folder) == stage_names
    assert run_and_get_executed_stages() == []


def test_empty_result_round_trips(spark, folder, tmp_path, monkeypatch):
    stages = [
        ("toxicity", lambda spark, docs, sf_dir: docs.limit(0)),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert (
        corpus_pipeline.run(spark, str(folder), str(tmp_path))
        .select("text", "shard", "slot")
        .collect()
        == []
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_corpus_returns_no_rows(spark, folder, name, side_by_side):
    def check(name: str) -> None:
        assert (
            dict(corpus_pipeline.STAGES)[name](
                spark, corpus(spark, []), str(folder)
            ).collect()
            == []
        )

    side_by_side(check, name)
