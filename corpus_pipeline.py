"""From a raw corpus to shuffled training shards.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage is checkpointed as Parquet
under OUTPUT and read back as the next stage's input. The final output is partitioned by shard. Each stage records
its lineage, so a rerun resumes after an interruption and recomputes only the stages affected by changed inputs.

All stages preserve input columns, process texts of any length without truncation, and return no rows for empty input.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from issuerbook.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from issuerbook.llm.queries import (
    BUDGET_SHARE,
    MAX_EPOCHS,
    N_SHARDS,
    WEIGHT_CYCLE,
    read_table,
)
from issuerbook.session import create_session, scratch_path
from issuerbook.sources.folder import HadoopFolder
from issuerbook.workspace import workspace

SETTINGS = {
    "toxicity": {"threshold": 0.5},
    "jaccard_join": {"shingle_words": 5, "threshold": 0.8},
    "decontamination": {"rule": decontamination.LeakRule()},
    "mixing": {
        "cycle": WEIGHT_CYCLE,
        "budget_share": BUDGET_SHARE,
        "max_epochs": MAX_EPOCHS,
    },
    "sharding": {"n_shards": N_SHARDS},
}
# Input tables that each stage reads in addition to the previous stage's output.
STAGE_INPUT_TABLES = {
    "toxicity": ["documents.parquet", "labels.parquet"],
    "decontamination": ["benchmark.parquet"],
}

# This file also serves as the stage's completion marker.
_STAGE_METADATA_FILE = "_stage.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    A single toxic sentence drops a document of any length. Null and empty texts are kept, and duplicate rows
    are kept or dropped together.
    """
    model = toxicity.train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, **SETTINGS["toxicity"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of near-duplicates or identical rows.

    All shingles are compared, even for very long texts. Rows with no ID or no words are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, **SETTINGS["jaccard_join"])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    A single match drops a document of any length. Null and empty texts are kept, and duplicate rows
    are kept or dropped together.
    """
    return decontamination.drop_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), **SETTINGS["decontamination"]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its target weight.

    Documents are never truncated, and duplicate rows are sampled together. Texts with no words are dropped.
    """
    settings = dict(SETTINGS["mixing"])
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, settings.pop("cycle")), **settings
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a random `shard` and a `slot` to every row, including duplicates, regardless of nulls or text length."""
    return sharding.shuffle_into_shards(docs, **SETTINGS["sharding"])


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the shards. `output` defaults to a scratch folder."""
    return _read_stage(
        write_stages(spark, sf_dir, output or scratch_path(spark, "pipeline"))
    )


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> HadoopFolder:
    """Write any missing or stale stages under `output` and return the final stage's folder.

    A completed stage is reused only if its input files, upstream stage and settings are unchanged.
    Otherwise it is written to a new numbered attempt folder. Nothing in `output` is overwritten or deleted.
    """
    input_dir = HadoopFolder(spark, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    attempt_dir = None
    origin = {}
    for stage_name, stage_fn in STAGES:
        stage_dir = HadoopFolder(spark, HadoopFolder(spark, output).path(stage_name))
        origin["tables"] = {
            table: input_dir.fingerprint([table])
            for table in STAGE_INPUT_TABLES.get(stage_name, [])
        }
        origin["settings"] = repr(SETTINGS[stage_name])
        attempt = _find_completed_attempt(stage_dir, origin) or _next_attempt_id(
            stage_dir
        )
        attempt_dir = HadoopFolder(spark, stage_dir.path(attempt))
        if not attempt_dir.exists(_STAGE_METADATA_FILE):
            with workspace():
                _write_stage(
                    stage_fn(spark, docs, sf_dir),
                    attempt_dir,
                    origin,
                    by_shard=stage_name == "sharding",
                )
        docs = _read_stage(attempt_dir)
        origin = {"after": f"{stage_name}/{attempt}", "which_was": origin}
    return attempt_dir


def _find_completed_attempt(stage_dir: HadoopFolder, origin: dict) -> str | None:
    completed = (
        attempt
        for attempt in stage_dir.entries("")
        if stage_dir.exists(f"{attempt}/{_STAGE_METADATA_FILE}")
    )
    metadata = {
        attempt: json.loads(stage_dir.read_text(f"{attempt}/{_STAGE_METADATA_FILE}"))
        for attempt in completed
    }
    return next(
        (attempt for attempt, entry in metadata.items() if entry["origin"] == origin),
        None,
    )


def _next_attempt_id(stage_dir: HadoopFolder) -> str:
    return str(max(map(int, filter(str.isdigit, stage_dir.entries(""))), default=0) + 1)


def _write_stage(
    docs: DataFrame, folder: HadoopFolder, origin: dict, by_shard: bool
) -> None:
    if by_shard:
        sharding.write_shards(docs, folder.root)
    else:
        docs.write.parquet(folder.root)
    folder.create_text(
        _STAGE_METADATA_FILE,
        json.dumps({"origin": origin, "schema": docs.schema.jsonValue()}),
    )


def _read_stage(folder: HadoopFolder) -> DataFrame:
    """Read a stage's output using its saved schema, since an empty corpus has no shard files to infer it from."""
    schema = StructType.fromJson(
        json.loads(folder.read_text(_STAGE_METADATA_FILE))["schema"]
    )
    return folder.spark.read.schema(schema).parquet(folder.root)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    print(
        "The shards are in",
        write_stages(
            create_session("corpus pipeline"), arguments.folder, arguments.output
        ).root,
    )
