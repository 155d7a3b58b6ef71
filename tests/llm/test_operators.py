"""The training-data operators on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm import bpe, chat, fingerprints, lines, mixing, quality, sharding, similar, token_store, toxicity
from tripyard.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, words: int) -> str:
    """Invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 9))) for _ in range(words))


def table(spark, texts):
    """Documents with a column whose name an operator might want for itself."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer_json(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


ODD = [None, "", " ", "a", "don't  stop\n\n now 42!!", "é́ü 你好 🙂", "x<|endoftext|> y", "\x1c.\x1c a b", "ab" * 900,
       "　  x \x85", prose(1, 3000)]


def test_chat_folds_events_and_reads_back(spark):
    # Made-up chat events; texts hold strings that look like markers.
    marker = r"\### Assistant: </turn> <\turn a> ok"
    rows = [
        (1, 0, 0, "message", "user", marker), (1, 1, 1, "message", "assistant", "He"), (1, 1, 2, "delta", None, "llo"),
        (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "Hi"), (1, 1, 5, "delta", None, marker),
        (1, 0, 6, "edit", None, "edited " + marker), (2, 0, 0, "message", None, None), (2, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(rows, "conv_id long, turn long, seq long, kind string, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.formatted(events)).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [
        ("user", "edited " + marker, ""), ("assistant", "Hi" + marker, "Hi" + marker)
    ]
    assert [tuple(t) for t in found[2]["turns"]] == [("", "", ""), ("", "", "")]
    assert chat.formatted(events.limit(0)).count() == 0


def test_highest_quotients_and_targets():
    pick = random.Random(2)
    for _ in range(50):
        wanted = [pick.choice([0.0, pick.uniform(1, 99), 10.0]) for _ in range(pick.randint(1, 6))]
        most, seats = [pick.randint(0, 30) for _ in wanted], pick.randint(0, 60)
        expected = [0] * len(wanted)
        for _ in range(seats):
            open_ = [i for i, w in enumerate(wanted) if w > 0 and expected[i] < most[i]]
            if open_:
                expected[max(open_, key=lambda i: (wanted[i] / (2 * expected[i] + 1), -i))] += 1
        assert mixing.quotas(wanted, most, seats) == expected
    assert mixing.targets([10, 100, 0], [5, 1, 1], 60, 2) == [20, 40, 0]


def test_mix_takes_what_its_shares_say(spark):
    docs = table(spark, [prose(i, 40 + i) for i in range(60)] + [None, ""])
    measured = docs.select("doc_id", "source", F.regexp_count("text", F.lit(mixing.WORD)).cast("long").alias("size"), "text")
    measured = measured.fillna({"size": 0}).withColumn("source_size", F.lit("old")).withColumn("target", F.lit("old"))
    sizes = mixing.source_sizes(measured)
    plan = mixing.shares(sizes, {s: 1 + i for i, s in enumerate(sizes)}, 1.5 * sum(sizes.values()))
    rows = mixing.mixed(measured, plan, seed=7).select("*", F.expr(
        "transform(pieces, p -> p.words)"
    ).alias("taken")).collect()
    taken = Counter()
    for row in rows:
        assert sum(row["taken"]) <= 2 * row["size"]
        taken[row["source"]] += sum(row["taken"])
    assert {(r["source"], r["source_size"], r["target"]) for r in rows} == {(s.source, s.size, s.target) for s in plan}
    assert len(rows) == 62 and {s.source: s.cuts[-1] for s in plan} == dict(taken)
    assert all(abs(s.target - s.cuts[-1]) <= 64 for s in plan)
    cut = spark.createDataFrame([(" a b\n c  d ",)], "t string").select(mixing.cut_text(F.col("t"), F.lit(1), F.lit(2)))
    assert cut.first()[0] == "b\n c  "


def test_token_shards_round_trip(spark):
    tokenizer = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    shards = token_store.write_shards(table(spark, ODD), tokenizer_json("word_bpe_49k.json"), end_id=1)
    start = 0
    for text, row in zip(ODD, token_store.read_documents(shards).orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_expands_to_the_ids_at_any_place():
    ids = np.random.default_rng(3).integers(0, 6, 5000).astype(np.uint32)
    ids[1000:1400] = 4
    ends = np.array([0, 7, 7, 1200, 5000])
    symbols, symbol_ends, first, rules = token_store.compress(ids, ends)
    assert len(rules) and len(symbols) < len(ids) and (token_store.expand(symbols, first, rules) == ids).all()
    for begin, end, low, high in zip([0, *symbol_ends], symbol_ends, [0, *ends], ends, strict=False):
        assert (token_store.expand(symbols[begin:end], first, rules) == ids[low:high]).all()
    shard = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "first_rule": first,
             "rule_lengths": token_store.expansion_lengths(first, rules).tobytes()}
    for start, count in ((0, 5000), (1199, 2), (4999, 1), (17, 0), (1003, 300)):
        assert (token_store.read_ids(shard, start, count) == ids[start:start + count]).all()


def test_byte_bpe_equals_the_library(spark):
    library = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    pick = random.Random(4)
    texts = ODD + ["".join(pick.choices("ab 's\n\t.é\x1c \x850Ⅷ🙂\r", k=pick.randint(0, 40))) for _ in range(500)]
    rows = bpe.round_trip(table(spark, texts), tokenizer_json("byte_bpe_50k.json"), ["doc_id"]).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", "one", "one", "one two"]
    for i in range(12):
        base = prose(i, 150).split()
        for j in range(1 + i * 2):
            copy = list(base)
            copy[(7 * j) % 150] = f"new{j}" if j else copy[0]
            texts.append(" ".join(copy))
    sets = [set(zip(*[w[k:] for k in range(min(5, len(w)))])) if (w := (t or "").split()) else set() for t in texts]
    root, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = similar.similar_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r["class_id"], r["n_links"]) for r in rows] == [(root[i], links[i]) for i in range(len(texts))]


def test_texts_that_share_a_passage_are_soon_settled(spark, monkeypatch):
    passage = prose(50, 75)
    texts = [f"{passage} {prose(100 + i, 30)}" for i in range(60)]
    texts.append(f"{texts[0]} more")
    rounds, buckets = [], similar._buckets

    def counted(*args):
        rounds.append(args)
        assert len(rounds) <= 4
        return buckets(*args)

    monkeypatch.setattr(similar, "_buckets", counted)
    rows = similar.similar_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r["class_id"], r["n_links"]) for r in rows] == [(0, 1), *[(i, 0) for i in range(1, 60)], (0, 1)]


def test_lines_stay_once(spark):
    long = prose(9, 80)
    texts = [f"A line.\n{long}\n---", f"a  LINE\n---\nown {prose(5, 9)}", f"{long}x\n\n{prose(6, 9)}", None, ""]
    docs = table(spark, texts).union(spark.createDataFrame([(None, "A line.", None, None, None, None)], SCHEMA))
    rows = {r["document"]["doc_id"]: r for r in lines.deduplicated(docs).collect()}
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == texts[1].split("\n", 1)[1]
    assert rows[2]["text"] == texts[2].split("\n", 1)[1]
    assert rows[3]["text"] is None and rows[4]["text"] == "" and rows[None]["text"] == "A line."


def test_lines_with_a_changed_word_go(spark):
    texts = []
    for i in range(60):
        words = prose(1000 + i, (8, 20, 40)[i % 3]).split()
        place = min(range(len(words)), key=lambda k: (len(words[k]) > 5, (k - i) % len(words)))
        texts += [" ".join(words), " ".join([*words[:place], "qqq", *words[place + 1:]])]
    texts += ["chapter one", "chapter onx", "这是一个没有空格的很长的句子" * 4, "这是一个没有空格的很长的句子" * 4 + "了"]
    rows = lines.deduplicated(table(spark, texts)).orderBy("doc_id").collect()
    assert not any(r["n_dropped"] for r in rows[::2])
    assert sum(r["n_dropped"] for r in rows[1::2]) >= 0.9 * len(texts) / 2


def test_common_phrases_do_not_bring_lines_together(spark):
    pick = random.Random(4)
    words = [["".join(pick.choices("abcdeinorst", k=7)) for _ in range(7)] for _ in range(40)]
    texts = [" ".join([*line[:4], "one of the", *line[4:]]) for line in words]
    runs = Counter(run for r in lines.line_hashes(table(spark, texts)).collect() for run in r["by_words"])
    assert len(runs) >= 4 * len(texts) and max(runs.values()) == 1
    short = table(spark, [f"{a} the {b} the {c}" for a, b, c, *_ in words])
    runs = Counter(run for r in lines.line_hashes(short).collect() for run in r["by_letters"])
    assert max(runs.values()) <= len(words) / 10


def test_short_lines_of_all_lengths_find_their_copies(spark):
    texts = []
    for i in range(120):
        line = prose(3000 + i, 20)[:12 + i // 3].strip()
        texts += [line, f"{line[:5]}{line[5:].replace(line[7], 'q', 1)}"]
    rows = lines.deduplicated(table(spark, texts)).orderBy("doc_id").collect()
    assert not any(r["n_dropped"] for r in rows[::2])
    assert sum(r["n_dropped"] for r in rows[1::2]) >= 0.95 * len(texts) / 2


def test_every_line_of_a_group_meets_those_of_others(spark):
    # Lines 1 and 2 are one group; only line 2 has a length that line 3 can be similar to. Line 4 is tiny and line 5 is not.
    sample = 1 + (2 << 16) + (3 << 32)
    rows = [(7, 1, 50, sample, 2, 1), (7, 2, 60, sample, 2, 1), (7, 3, 70, sample, 2, 3),
            (8, 4, 15, 9, 100, 4), (8, 5, 17, 9, 100, 5)]
    grouped = spark.createDataFrame(rows, "run long, line long, n_chars int, low long, size long, root long").withColumn(
        "high", F.lit(0).cast("long")
    )
    found = [{tuple(r) for r in lines.pairs_apart(grouped, 0.8, every).collect()} for every in (False, True)]
    assert found == [{(4, 5)}, {(2, 3)}]


def test_components(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 95), (95, 90), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90}


def test_sketches_give_back_what_differs(spark):
    lines_of = [(range(0), range(0)), (range(5), range(0)), (range(5), range(1, 6)), (range(60), range(3, 60)),
                (range(900), range(300, 1500)), (range(40), range(100, 140)), (range(7), range(7))]
    texts = [tuple("\n".join(map(str, side)) for side in pair) for pair in lines_of]
    df = spark.createDataFrame([*texts, (None, "")], "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")
    ).select("a.digests", F.col("b.digests").alias("others"), fingerprints.differing(F.col("a"), F.col("b")).alias("found"))
    for row, (a, b) in zip(df.collect(), [*lines_of, ((), ())], strict=True):
        assert len(row["found"]) == len(set(a) ^ set(b))
        assert set(row["found"]) == set(row["digests"]) ^ set(row["others"])


def test_sketches_of_one_long_line_show_what_stayed(spark):
    texts = [(prose(i, 200), prose(i, 200) + " " + prose(900 + i, 50)) for i in range(20)]
    texts.append(("一二三四五六七八九十百千万天地人你我他大小上下" * 2 + "中国文字没有空格所以每个字都是一个词", "新"))
    texts[-1] = (texts[-1][0], texts[-1][0] + texts[-1][1])
    texts.append(("same " * 60, "same " * 45 + "other"))
    df = spark.createDataFrame(texts, "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")
    ).select(fingerprints.likeness(F.col("a"), F.col("b")).alias("likeness"))
    found = [r["likeness"] for r in df.collect()]
    assert all(0.5 < likeness < 1 for likeness in found[:-2]) and min(found[-2:]) > 0


def test_toxicity_is_learned_and_held_out(spark):
    # Invented insults in invented prose.
    texts = [prose(i, 60) + (" zzgrumpf qqblarg" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", F.expr("cast(doc_id % 4 = 0 as int)").alias("label"))
    scores = toxicity.scored(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scores[300:400])
    assert all(0 <= r["score"] < 0.5 for r in scores[400:])
    assert toxicity.train(docs, labels.limit(0)).features.size == 0


def test_shards_are_even_and_repeatable(spark):
    for count in (1, 2, 3, 1000):
        assert sorted(sharding.permuted(np.arange(count), count, 5)) == list(range(count))
    docs = table(spark, ["same"] * 50 + [None] * 3).select("doc_id")
    rows = [sharding.sharded(docs, ["doc_id"], 4, 5).orderBy("doc_id").collect() for _ in range(2)]
    assert rows[0] == rows[1]
    assert sorted((r["shard"], r["slot"]) for r in rows[0]) == [(s, i) for s in range(4) for i in range(14 - (s > 0))]
    assert sharding.sharded(docs.limit(0), ["doc_id"], 4, 5).count() == 0


def test_quality_measures_and_hosts(spark):
    assert quality.measures("a b c a b c # x\nq\nq\n \n") == (10, 10, 1, 1, 6)
    good = [(i, prose(i, 60), "good") for i in range(30)]
    bad = [(100 + i, "short" if i else prose(77, 60), "bad") for i in range(30)]
    docs = spark.createDataFrame([*good, *bad, (200, None, None), (201, prose(3, 60), None)], "doc_id long, text string, source string")
    kept = {r["document"]["doc_id"] for r in quality.judged(docs, ["doc_id"]).where("kept").collect()}
    assert kept == {*range(30), 201}
    assert quality.judged(docs.limit(0), ["doc_id"]).count() == 0
