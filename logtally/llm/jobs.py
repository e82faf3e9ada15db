"""Every operator applied to the ``documents`` table of a data set folder, with standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import (bpe, byte_ranks, exact, infill, language, licenses, mixing, passages, phrases, quality,
                          scoring, simhash, token_files)
from logtally.session import new_work_folder
from logtally.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def id_remainder(divisor: int, remainder: int) -> str:
    """A condition that holds out the documents whose hashed id leaves this remainder."""
    return f"crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {divisor} = {remainder}"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.scan(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact.copy_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return passages.remove_repeated(read_table(spark, folder, "documents"), window=13)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), tokenizer_file(), path)
    return token_files.read_checksums(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.positions(read_table(spark, folder, "documents"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_documents(read_table(spark, folder, "documents"), held_out=id_remainder(7, 2))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.group_near_copies(read_table(spark, folder, "documents"), shingle=4, distance=4)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.identify(read_table(spark, folder, "documents"), held_out=id_remainder(4, 2))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_file())


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    return infill.digests(infill.output_pieces(read_table(spark, folder, "documents"), seed=7, rate=100, spm_rate=50))


def rank_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    ranks = byte_ranks.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_ranks.round_trip(read_table(spark, folder, "documents"), ranks)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.find_phrases(read_table(spark, folder, "documents"), least=100, top=2000)
