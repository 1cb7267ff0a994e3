"""The text operators against plain Python versions, on small made-up texts with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackspark.llm import components, decontaminate, line_dedup, packing, quality_rating, quality_rules, shingle_join, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def tables():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a few bases with edits, copies, nulls, empty and very long ones."""
    rng = random.Random(5)
    words = ["river", "Stone", "über", "the", "of", "light,", "año", "#1", "go", "walk"]
    bases = [[rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.choice([3, 8, 40, 90, 300]))] for _ in range(12)]
    out = []
    for i in range(150):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append((i, rng.choice([" ", " ", "\n", "  "]).join(text)))
    return out + [(200, None), (201, ""), (202, " \n "), (203, "one"), (204, "ONE"), (205, "word " * 30_000), (206, "x" * 100_000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column that clashes with the operators' own names must not matter.
    return spark.createDataFrame([(*x, "s") for x in rows], "doc_id long, text string, node string")


def empty(docs):
    return docs.where("false")


def test_repetition_measures(spark, docs, rows):
    model = np.zeros(quality_rules.BUCKETS, np.float32)
    got = {x["doc_id"]: x for x in quality_rules.judge_documents(docs, model).collect()}
    for doc_id, text in rows:
        words, lines, seen = WORD.findall(text or ""), 0, set()
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), lines, len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.keep_documents(docs, model).columns == docs.columns
    assert quality_rules.judge_documents(empty(docs), model).count() == 0


def test_near_duplicates(spark, docs, rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:  # spread the smallest id until nothing changes
        before = list(root)
        for i, x in enumerate(sets):
            for j in range(i):
                common = len(x & sets[j])
                if common and 100 * common >= 75 * (len(x) + len(sets[j]) - common):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    want = sorted((rows[i][0], len(x), rows[root[i]][0]) for i, x in enumerate(sets))
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == want
    assert shingle_join.near_duplicates(empty(docs)).count() == 0


@pytest.mark.parametrize("changes", [4, 9])
def test_near_duplicates_in_a_crowd(spark, changes):
    """Made-up near copies of one text, more than a shared part compares pair by pair, many at the edge of similarity."""
    rng = random.Random(changes)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(130):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(changes)):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(146)} for _, t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = shingle_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["component_id"] for x in got} == dict(enumerate(root))


def test_components_in_steps(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i % 9] + [(100, 3), (7, 7)], "a long, b long")
    one = sorted(map(tuple, components.connected_components(links).collect()))
    assert sorted(map(tuple, components.connected_components(links, one_task_links=0).collect())) == one


def test_leaks(spark, docs, rows):
    items = [(1, rows[5][1]), (1, rows[9][1]), (2, "The Of"), (3, None), (None, "river"), (4, "!!")]
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows = defaultdict(set)
    for item, text in items:
        words = find((text or "").translate(LOWER))
        n = min(10, len(words))
        for i in range(len(words) - n + 1) if words and item else ():
            windows[tuple(words[i : i + n])].add(str(item))
    want = []
    for doc_id, text in rows:
        words, hit, found = find((text or "").translate(LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    found |= own
                    hit |= set(range(i, i + n))
        want.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, decontaminate.find_leaks(docs, benchmark).collect())) == want
    assert decontaminate.find_leaks(docs, empty(benchmark)).where("contaminated").count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines(spark, edits):
    rng = random.Random(edits)
    bases = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 13))) for _ in range(10)]
    texts = []
    for i in range(40):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(bases))
            for _ in range(rng.choice([0, 1, 2, 3])):
                line[rng.randrange(len(line))] = rng.choice(["", "a", "bb"])
            lines.append("".join(line))
        texts.append((i, "\n".join(lines)))
    texts += [(90, None), (91, "")]
    seen, want = [], {}
    for doc_id, text in texts:
        kept = []
        for line in text.split("\n") if text is not None else ():
            again = line != "" and (line in seen or len(line) >= 6 and any(len(x) >= 6 and distance(line, x) <= edits for x in seen))
            seen.append(line)
            kept += [] if again else [line]
        want[doc_id] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    out = line_dedup.drop_repeated_lines(docs, line_dedup.LineParams(edits, 6))
    assert {x["doc_id"]: x["text"] for x in out.collect()} == want


def test_short_lines(spark):
    """Equal short lines go, near-equal and blank ones stay."""
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nA"), (2, "All rights reserved.\n\n \nAll rights reserved"), (3, "B\n \nA")], "doc_id long, text string")
    got = {x["doc_id"]: x["text"] for x in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: "All rights reserved.\n\nA", 2: "\n \nAll rights reserved", 3: "B\n "}


def test_code_keeps_its_lines(spark):
    code = "def f(x):\n    if x:\n        return 0\n}\n} else if (a) {\n# the end"
    docs = spark.createDataFrame([(i, f"{code}\nAll rights reserved.\nNumber {i}") for i in range(5)], "doc_id long, text string")
    out = line_dedup.drop_repeated_lines(docs, line_dedup.LineParams(short_lines=line_dedup.SENTENCES)).collect()
    assert {x["doc_id"]: x["text"] for x in out} == {i: f"{code}\n{'' if i else 'All rights reserved.' + chr(10)}Number {i}" for i in range(5)}


def test_long_lines_with_other_words(spark):
    """Made-up long lines: some words are replaced, left out or added."""
    rng = random.Random(3)
    seen, texts, want = [], [], {}
    bases = [[f"{rng.choice('abcde')}{rng.randrange(90)}" for _ in range(n)] for n in (18, 20, 21, 40, 74, 76, 99, 101, 130)]
    for i in range(70):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([["new"], ["other"], [], [words[at], "more"]])
        limits = [(min(len(words), len(x)), x) for x in seen]
        again = any(distance(words, x) <= (4 if n >= 100 else 3 if n >= 75 else 2) for n, x in limits if n >= 20)
        again = again or any(distance(" ".join(words), " ".join(x)) <= 1 for n, x in limits if n < 20 and abs(len(words) - len(x)) < 2)
        seen.append(words)
        texts.append((i, " ".join(words)))
        want[i] = int(again)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert 0 < sum(want.values()) < len(want)
    assert {x["doc_id"]: x["n_removed"] for x in line_dedup.drop_repeated_lines(docs).collect()} == want


def test_lines_that_share_a_half(spark):
    """Made-up lines with one common half, some of them near copies of a line that is not the earliest."""
    rng = random.Random(5)
    head = "".join(rng.choice("abcdef") for _ in range(40))
    tails = ["".join(rng.choice("uvwxyz") for _ in range(40)) for _ in range(150)]
    lines = [head + x for x in tails] + [head + x[:9] + "-" + x[10:] for x in tails[100:]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for depth in (0, 1, 3):
        out = line_dedup.drop_repeated_lines(docs, line_dedup.LineParams(depth=depth)).collect()
        assert {x["doc_id"] for x in out if x["n_removed"]} == set(range(150, 200))


def test_few_pairs_of_lines_with_a_common_passage(spark, monkeypatch):
    """Made-up lines that share a passage and little else are not compared pair by pair."""
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(20))
    lines = [" ".join([passage, *(f"w{rng.randrange(10**6)}" for _ in range(20))]) for _ in range(120)]
    lines += [x.replace("p3", "other") for x in lines[100:]]
    compared, verified = [], line_dedup._verified

    def counted(pairs, texts, params):
        compared.append(pairs.count())
        return verified(pairs, texts, params)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), line_dedup.LineParams(depth=0)).collect()
    assert {x["doc_id"] for x in out if x["n_removed"]} == set(range(120, 140))
    assert sum(compared) < 2 * len(lines)


def test_packing(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4") for i, text in rows}
    sequences, sizes = defaultdict(list), Counter()
    for x in packing.pack_documents(docs, path, capacity=256).collect():
        piece = ids[x["doc_id"]][x["start"] : x["start"] + x["length"]]
        assert (len(piece), zlib.crc32(piece.tobytes())) == (x["length"], x["ids_crc32"])
        sequences[x["sequence_id"]].append((x["offset"], x["length"]))
        sizes[x["doc_id"]] += x["length"]
    assert sizes == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(empty(docs), path).count() == 0


def test_spliced_token_counts(rows):
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), chunk=50, overlap=8)
    texts = [text[:20_000] for _, text in rows if text] + [" " * 300, "a  b\n c" * 90, "▁a ▁▁b▁ c" * 50]
    assert counter.counts(texts) == [len(x) for x in counter.encode(texts)]


def test_token_counts(spark):
    """Nulls, sizes in bytes and the limit; a column named like a result does not matter."""
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", "é ü", "<s> plain", "ab ▁c " * 15_000]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, n_tokens int")
    model = SentencePieceProcessor(model_file=path)
    sizes = [len(model.encode(x or "")) for x in texts]
    want = [(i, len((x or "").encode()), n, n > 4) for i, (x, n) in enumerate(zip(texts, sizes))]
    assert sorted(map(tuple, token_counts.count_tokens(docs, path, limit=4).collect())) == want
    assert token_counts.count_tokens(docs.where("false"), path).count() == 0


def test_ratings_on_held_out_texts(spark, tables):
    """Fit on half of the labelled documents, rate the other half."""
    docs, labels = (spark.read.parquet(f"{tables}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    labels = labels.select("doc_id", grade.alias("grade"), (F.xxhash64("doc_id") % 2 == 0).alias("train"))
    model = quality_rating.fit(docs, labels.where("train"))
    rated = quality_rating.rate_documents(docs, model).join(labels.where("NOT train"), "doc_id").collect()
    assert sum(x["selected"] == (x["grade"] == 2) for x in rated) >= 0.9 * len(rated)
    assert all(x["tails"] == sorted(x["tails"], reverse=True) for x in rated)


def test_quality_on_held_out_texts(spark, tables):
    """Learn from four fifths of the trusted documents; of the other labelled ones, clean texts stay and toxic ones go."""
    docs, labels = (spark.read.parquet(f"{tables}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    train = F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0
    judged = quality_rules.judge_documents(docs, quality_rules.fit(docs, labels.where(train))).where("NOT base_failed")
    shares = judged.join(labels.where(~train & (F.col("quality") == 1)), "doc_id").groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, shares))
    assert kept[0] >= 0.95 and kept[1] <= 0.05, kept
