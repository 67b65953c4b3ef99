"""A corpus made ready for training, stage by stage: each stage's rows are written, and the next one reads them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from outletlens.llm import mixing, near_duplicates, personal_data, pieces, quality
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return quality.filter_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data replaced by the names of its kinds."""
    return personal_data.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document in the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model, pieces.piece_scores(docs, model)).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, root), f"corpus_{name.replace(' ', '_')}")
    return docs
