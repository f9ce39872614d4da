"""Jobs over a folder of tables that apply the operators of this subpackage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import backoff_lm, exact_search, labelled, mixing, near_text, near_vectors, packing, quality, repeats, token_store, toxicity, warc
from daybook.llm.common import remove_at_exit
from daybook.llm.vectors import usable
from daybook.session import work_dir
from daybook.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
SEQUENCE_TOKENS = 4096
END_OF_TEXT_ID = 1
STORE_END_ID = 2
MAX_LABELLED = 20_000
CERTAIN = 0.7


def fold(count: int) -> Column:
    """A document's fold by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with
    sources weighted 5, 2, 1 in turn and none taken more than twice."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, cap=2.0)
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages, then reads every record back through the index."""
    pages, root = read_table(spark, tables, "pages"), work_dir(spark, "archives")
    captures = warc.write_archives(pages, root, date="2024-01-01T00:00:00Z")
    remove_at_exit(spark, root)
    directory = warc.write_index(captures, root)
    kind = pages.schema["page_id"].dataType
    return warc.read_records(warc.read_index(directory, root), root).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    sample = labelled.labelled_sample(docs, labels, "toxic", max_rows=MAX_LABELLED, keep=fold(3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_factorization_machine(sample))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= CERTAIN).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    sample = labelled.labelled_sample(docs, labels, "quality", max_rows=MAX_LABELLED, keep=fold(4) != 2)
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(sample))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= CERTAIN).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scores = backoff_lm.score_texts(docs, fold(10) != 0)
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth vector by integer inner product."""
    vectors = read_table(spark, tables, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    found = exact_search.exact_top_k(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    found = near_vectors.near_duplicate_vectors(read_table(spark, tables, "embeddings"), cosine=0.95)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_text.near_duplicates(read_table(spark, tables, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes found elsewhere."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    spans = F.coalesce("removed", F.array())
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", length.alias("n_bytes"), (length - F.octet_length("kept")).alias("n_removed"),
                        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, tokenised, in as few sequences of 4096 tokens as possible."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), vocabulary, capacity=SEQUENCE_TOKENS, end_id=END_OF_TEXT_ID)
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(summed, capacity=SEQUENCE_TOKENS, order_by=["doc_id", "piece"])


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all documents to disk and reads every one back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    root = work_dir(spark, "tokens")
    index = token_store.write_tokens(read_table(spark, tables, "documents"), root, vocabulary, end_id=STORE_END_ID)
    remove_at_exit(spark, root)
    return token_store.read_tokens(index, root).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
