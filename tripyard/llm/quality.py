"""Quality rules for documents and their hosts.

A document fails on its own when it is short or repeats itself. Failures are then counted by host, each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to them, and hosts whose rate stays
too high lose all their documents.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[str]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, end)
            end = start + 3
    return total


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of a text."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measured(texts: pd.Series) -> pd.DataFrame:
    rows = [measures(text or "") for text in texts]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in _MEASURES.split(", ")])


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all documents. Its weight comes from how far the hosts' rates spread
    beyond what chance explains: hosts that differ little are drawn strongly towards the mean.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("int")).alias("failed")
    )
    totals = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    mean = (totals["failed"] or 0) / (totals["n"] or 1)
    spread = F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2)
    squares = hosts.agg(F.sum(spread), F.sum(F.col("n") * F.col("n"))).first()
    chance = mean * (1 - mean)
    # Method of moments: the part of the weighted spread between hosts that binomial noise leaves over.
    scale = (totals["n"] or 1) - (squares[1] or 0) / (totals["n"] or 1)
    between = max(0.0, ((squares[0] or 0.0) - chance * max(totals["hosts"] - 1, 0)) / scale) if scale > 0 else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("rate"))


def judged(
    docs: DataFrame, carry: list[str], text: str = "text", host: str = "source", min_words: int = 50,
    max_repeated_percent: int = 50, max_host_rate: float = 0.5,
) -> DataFrame:
    """The measures and the verdict for every document.

    Returns ``document`` (a struct of the columns named in ``carry``), the measures, ``base_failed`` and ``kept``.
    A document is dropped if it fails by itself or if its host's shrunk failure rate is above ``max_host_rate``.
    A null text counts as empty and fails; a document without a host is judged by itself only. Repeated rows are
    judged one by one, and an empty table gives an empty result.
    """
    repeated = F.col("measures.n_repeat_words") * 100 > F.col("measures.n_words") * max_repeated_percent
    own = stored(
        docs.select(
            F.struct(*[F.col(f"`{name}`") for name in carry]).alias("document"), F.col(host).alias("host"),
            F.pandas_udf(_measured, _MEASURES)(F.col(text)).alias("measures"),
        ).select(
            "document", "host", "measures.*", ((F.col("measures.n_words") < min_words) | repeated).alias("base_failed")
        ),
        "judged",
    )
    # Only refused hosts are joined back, so the common case is a join with a few rows.
    refused = host_rates(own).where(F.col("rate") > max_host_rate).select("host", F.lit(True).alias("refused"))
    return own.join(refused, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("refused").isNull()
    ).drop("host", "refused")
