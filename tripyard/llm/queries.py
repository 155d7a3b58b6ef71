"""One job per operator over whole tables: each takes ``(spark, data_root)`` and returns a DataFrame.

``documents`` has ``doc_id, text, lang, source, n_chars``, ``labels`` has ``doc_id, toxic``, and ``conversations`` has
``conv_id, turn, role, text``. Tokenizer files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    bpe,
    chat,
    fingerprints,
    language,
    lines,
    mixing,
    quality,
    search,
    sharding,
    similar,
    token_store,
    toxicity,
    whitening,
)
from tripyard.llm.tables import stored

MIX_WEIGHTS = (5, 2, 1)  # given to the sources in turn
MIX_SHARE = 1.5
SEED = 20_240_601


def documents(spark: SparkSession, data_root: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """The contents of a tokenizer file; tasks get them from the driver and need no file of their own."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (rows by turn) and digest what the output says, read back from it.

    One row per conversation: the number of turns, the digest of all roles and texts, the length and digest of the
    text under the loss mask, and the length of the formatted conversation.
    """
    events = conversations.select(
        "conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )
    read = chat.read_back(chat.formatted(events))
    line = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    trained = F.array_join("turns.trained", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def mix_documents(measured: DataFrame) -> DataFrame:
    """Mix documents (``doc_id, source, size``): sources weigh 5, 2 and 1 in turn and give 150 % of all words."""
    sizes = mixing.source_sizes(measured)
    weights = {source: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, source in enumerate(sizes)}
    return mixing.mixed(measured, mixing.shares(sizes, weights, MIX_SHARE * sum(sizes.values())), SEED)


def source_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD)).cast("long")
    measured = stored(documents(spark, data_root).select("doc_id", "source", words.alias("size")), "word-counts")
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["words"])
    return mix_documents(measured).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def stored_tokens(spark: SparkSession, data_root: str) -> DataFrame:
    """Encode all documents, store their ids compressed, and report each document as read back from the store."""
    docs = documents(spark, data_root)
    return token_store.read_documents(token_store.write_shards(docs, tokenizer_file("word_bpe_49k.json"), end_id=1))


def near_duplicates(spark: SparkSession, data_root: str) -> DataFrame:
    """The group of near duplicates of every document and how many documents it is linked with."""
    return similar.similar_documents(documents(spark, data_root))


def byte_bpe_round_trip(spark: SparkSession, data_root: str) -> DataFrame:
    """Encode every document and decode its ids: their number and the digests of the ids and of the decoded text."""
    coded = bpe.round_trip(documents(spark, data_root), tokenizer_file("byte_bpe_50k.json"), ["doc_id"])
    return coded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def line_dedup(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document without the lines that occur, exactly or nearly, earlier in the corpus."""
    return lines.deduplicated(documents(spark, data_root).select("doc_id", "text")).select(
        "document.doc_id", "n_lines", "n_dropped", "text"
    )


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike the fingerprints are.

    ``versions`` has ``doc_id, text, edited`` and ``next``, the sketch of an unrelated text to compare with.
    """
    found = versions.select(
        "doc_id", "next", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch(F.col("text")).alias("own"), fingerprints.sketch(F.col("edited")).alias("changed"),
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(F.col("own")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def toxicity_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the labels of the held-out fifth."""
    docs = documents(spark, data_root).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def shuffled_shards(spark: SparkSession, data_root: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts in a reproducible random order."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.sharded(docs, ["doc_id", "text_crc32", "size"], shards=8, seed=SEED).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def host_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Measure every document and judge it by its own failures and those of its source."""
    return quality.judged(documents(spark, data_root), carry=["doc_id"]).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def ranked_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test questions and their sources."""
    return search.ranked(documents(spark, data_root), spark.read.parquet(f"{data_root}/benchmark.parquet"), best=20)


def document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """The language of every document, by profiles that never saw the held-out third."""
    docs = documents(spark, data_root).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language.learn(docs.where(~held_out))
    return language.identified(docs.select("doc_id", "text"), profiles, ["doc_id"]).select(
        "document.doc_id", "lang_pred", "score"
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """Every embedding projected on the 32 main axes of all, one row per embedding and component.

    Entries are rounded down to 64ths and lifted by a million, so that all sums are exact. Embeddings that are null or
    hold an entry that is null, not finite or beyond 2^30 are dropped.
    """
    usable = F.forall("embedding", lambda entry: F.coalesce(F.abs(entry) < float(1 << 30), F.lit(False)))
    lifted = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * 64) + 1_000_000)
    vectors = spark.read.parquet(f"{data_root}/embeddings.parquet").where(usable).select("vec_id", lifted.alias("vector"))
    found = whitening.whitened(vectors, ["vec_id"], components=32)
    entries = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")
    return found.select("document.vec_id", "n", "deviation", "identity_error", entries).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "entry.whitened", "entry.explained",
        "identity_error",
    )
