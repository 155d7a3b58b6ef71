"""Language profiles against a plain count of n-grams, and held-out accuracy."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pandas as pd

from tripyard.llm import language, queries


def plain_counts(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    return Counter(
        gram for word in words for size in range(1, 6) for start in range(len(word) + 3 - size)
        if (gram := f" {word} "[start:start + size]) != " "
    )


def test_ngrams_are_those_of_the_words():
    pick = random.Random(1)
    # A long text, so that n-grams at the ends of the pieces are counted too.
    long = "".join(pick.choices("abcé  .7\n", k=400_000))
    for text in ("Aab aab", " x", "l'été, DEUX 42 fois!", "a", long):
        keys, counts = language.ngram_counts(text)
        plain = plain_counts(text)
        assert sorted(counts.tolist()) == sorted(plain.values())
        by_length = Counter()
        for gram, n in plain.items():
            by_length[len(gram)] += n
        assert {size: int(counts[keys >> 60 == size].sum()) for size in by_length} == by_length
    assert len(language.ngram_counts("42 -- \n")[0]) == 0


def test_made_up_languages_are_told_apart(spark):
    # Two invented languages with their own syllables.
    pick = random.Random(3)
    syllables = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["kri", "zen", "ost", "lo"]}

    def prose(lang):
        return " ".join("".join(pick.choices(syllables[lang], k=pick.randint(1, 4))) for _ in range(30))

    rows = [(i, prose(lang), lang, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(200, None, "aa", None), (201, "", "bb", None), (202, "12 ?!", None, None), (None, prose("bb"), None, "y"), (3, "٣ ½", "cc", "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    profiles = language.learn(docs.where("doc_id < 80 or doc_id >= 200 or doc_id = 3"))
    assert profiles.languages == ["aa", "bb"]
    found = language.identified(docs, profiles, ["doc_id", "lang", "score"]).collect()
    assert len(found) == 125
    for row in found:
        if row["document"]["doc_id"] in (200, 201, 202) or row["document"]["score"] == "":
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
        else:
            assert row["lang_pred"] == (row["document"]["lang"] or "bb") and 0 < row["score"] <= 1
    untaught = language.learn(docs.limit(0))
    assert {r["lang_pred"] for r in language.identified(docs, untaught, ["doc_id"]).collect()} == {"und"}


def test_held_out_documents_are_recognised(spark, sf001):
    docs = pd.read_parquet(f"{sf001}/documents.parquet").set_index("doc_id")
    found = queries.document_languages(spark, sf001).toPandas()
    assert sorted(found["doc_id"]) == sorted(docs.index)
    assert all(found["held_out"] == [zlib.crc32(str(i).encode()) % 3 == 1 for i in found["doc_id"]])
    unseen = found[found["held_out"]]
    assert (unseen["lang_pred"].to_numpy() == docs.loc[unseen["doc_id"], "lang"].to_numpy()).mean() > 0.97
