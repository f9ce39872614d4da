"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept and the
folder of tables; ``run`` writes every stage's result before the next one reads
it, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import labelled, mixing, near_text, packing, quality, repeats
from daybook.llm.common import fresh_name, saved
from daybook.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
SEQUENCE_TOKENS = 4096
END_OF_TEXT_ID = 1
MAX_LABELLED = 20_000
# The last bytes of a UTF-8 character at a piece's start, the first ones at its end.
CUT_CHARACTERS = r"\A[\x80-\xBF]+|(?:[\xC2-\xF4]|[\xE0-\xF4][\x80-\xBF]|[\xF0-\xF4][\x80-\xBF]{2})\z"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely good than not, judging by the labelled ones.

    Null and empty texts are scored like others; repeated rows share their fate.
    """
    sample = labelled.labelled_sample(docs, read_table(spark, tables, "labels"), "quality", max_rows=MAX_LABELLED)
    score = fresh_name(docs, "score")
    scored = quality.score_quality(docs, quality.fit_quality(sample), output=score)
    return scored.where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Of rows that are equal in all columns one stays.  Null and empty texts have no
    copies, and an empty table gives an empty result.
    """
    groups = near_text.near_duplicates(docs)
    others = saved(groups.where(F.col("doc_id") != F.col("component")).select("doc_id"), "near-dropped")
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    again = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    # Only rows whose id repeats are compared whole.
    return kept.join(again, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(again, "doc_id", "left_semi").select(*docs.columns).distinct())


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without byte spans, and without the characters that their edges cut."""
    octets = F.decode(text.cast("binary"), "ISO-8859-1")  # one character for each byte
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))

    def whole(start: Column, end: Column) -> Column:
        piece = F.substring(octets, (start + 1).cast("int"), (end - start).cast("int"))
        return F.regexp_replace(piece, F.lit(CUT_CHARACTERS), F.lit(""))

    return F.encode(F.array_join(F.zip_with(starts, ends, whole), ""), "ISO-8859-1").cast("string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages found elsewhere, of which one copy stays; documents
    with nothing left go, those with a null text stay.

    Bytes of a character that a passage's end cuts through go with it.
    """
    removed = fresh_name(docs, "removed")
    found = repeats.remove_repeats(docs, keep_first=True, spans=removed, kept=None)
    cut = found.withColumn("text", F.when(F.col(removed).isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col(removed))))
    rest = cut.where(F.col(removed).isNull() | (F.trim("text") != ""))
    return rest.withColumn("n_chars", F.when(F.col(removed).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as a mix by source weights takes it.

    A null source is a source of its own, and null texts have no words to take.
    """
    mix = fresh_name(docs, "mix")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, output=mix)
    copy = fresh_name(mixed, "copy")
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens.

    Null and empty texts are one piece with the end id; repeated rows are packed once each.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, vocabulary, capacity=SEQUENCE_TOKENS, end_id=END_OF_TEXT_ID)
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(summed, capacity=SEQUENCE_TOKENS, order_by=["doc_id", "piece"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
