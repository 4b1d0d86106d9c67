"""Each corpus operator against a brute-force version, on small tables built
here: NULLs, empty and long texts, repeats, ties, extra columns, no rows.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartstar.llm import (
    byte_bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    token_files,
)
from cartstar.llm.corpus import documents, stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, band string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, words: int) -> str:
    """Made-up prose: the same seed gives the same words."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(["ra", "to", "mi", "ke", "lu", "é"], 3)) for _ in range(words))


def sample_texts() -> dict[int, str | None]:
    common = sentence(99, 12)
    long_text = sentence(1, 300)
    texts = [None, "", " \n\t", "a", "A", "a\n", long_text, long_text.replace(" ", "\n", 3), long_text + " more",
             long_text.upper(), "word " * 2000, "x" * 5000, "tab\there  double", "naïve 漢字 😀 'll 've", "\x1c\x85　 x"]
    texts += [f"{common}\n{sentence(k, 30 + k)}\n  {common.upper()} " for k in range(10, 17)]
    texts += [sentence(50, 80).replace("ra", "to", k) for k in range(6)]
    return dict(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def texts():
    return sample_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "a", "b", "é", ""][i % 5], None if i % 4 == 0 else len(text or ""),
             7, "x", "y") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def by_id(df) -> dict:
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_equal_texts(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    found = by_id(exact_dedup.equal_text_groups(docs))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i]) == (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.drop_equal_texts(docs).count() == len(groups)


def test_common_lines(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(line_dedup.drop_common_lines(docs))
    dropped = 0
    for i, text in texts.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if not (len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and max(holders[key(x)]) != i)]
        assert tuple(found[i]) == (i, "\n".join(stay), len(lines), len(lines) - len(stay))
        dropped += len(lines) - len(stay)
    assert dropped == 12


def test_known_common_lines_enter_no_further_run(spark):
    rows = [(k, k, 1) for k in range(40)] + [(k, 99, 1) for k in range(40)] + [(k, 77, 1) for k in (1, 2, 12, 22, 32)]
    hashes = spark.createDataFrame(rows, "doc_id bigint, hash_a bigint, hash_b bigint")
    batches = line_dedup.falling_ranges(hashes, 4)
    sizes = [hashes.where(batch).select("doc_id").distinct().count() for batch in batches]
    assert sum(sizes) == 40 and min(sizes) > 5
    runs = line_dedup.LineRuns(min_docs=5, fanout=9)
    for batch in batches:
        runs.add(hashes.where(batch))
    assert [run.where("hash_a = 99").count() for run in runs.levels[0]] == [1, 0, 0, 0]
    assert {(row.hash_a, row.last_doc) for row in runs.common().collect()} == {(99, 39), (77, 32)}
    assert len(line_dedup.falling_ranges(hashes.limit(0), 4)) == 1


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORDS.findall(words)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets, label = {i: shingles(text) for i, text in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i, one in sets.items():
            for j, other in sets.items():
                if one and 100 * len(one & other) >= 75 * len(one | other):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(near_dedup.near_duplicate_groups(docs))
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in found.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts}
    assert len(set(label.values())) < len(texts) - 5


def test_near_duplicates_around_one_long_passage(spark):
    # All share the passage (similarity 0.727); 2k and 2k + 1 also share six more words (0.776).
    passage = sentence(5, 164)
    rows = [(k, " ".join([passage, *(f"pair{k // 2}x{i}" for i in range(6)), *(f"own{k}x{i}" for i in range(24))]))
            for k in range(1200)]
    found = by_id(near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [k for k in range(1200) if found[k].component_id != k - k % 2] == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101)], "a bigint, b bigint")
    assert dict(near_dedup.connected_components(edges).collect()) == {k: 1 for k in range(1, 61)} | {100: 100, 101: 100}


def test_byte_bpe_equals_the_library_and_round_trips(spark, docs, texts, vocabulary):
    import tiktoken
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = byte_bpe.BytePairEncoding(byte_bpe.read_ranks(vocabulary))
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=own.ranks, special_tokens={})
    encode, decode = byte_bpe.encoder(spark, vocabulary), byte_bpe.decoder(spark, vocabulary)
    found = by_id(docs.select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("raw")))
    for i, text in texts.items():
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].raw) == (text or "").encode()


def test_odd_white_space_is_split_as_the_libraries_do(vocabulary):
    import random

    import tiktoken
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        own, by_library = byte_bpe.BytePairEncoding(byte_bpe.read_ranks(vocabulary)), token_files.LibraryEncoder(file.read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranked = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=own.ranks, special_tokens={})
    tokenizer, draw = Tokenizer.from_file(path), random.Random(8)
    parts = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "Ba", "7", "'s", "!", "é", "漢"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert own.encode(text).tolist() == ranked.encode_ordinary(text)
        assert np.frombuffer(by_library.encode(text), "<i4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_the_library_gets_new_words_once_and_together():
    """The words are made up for the test."""
    import random

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read(), limit=1500)
    encoder.SLICE_BYTES, encoder.JOINED = 9000, 1000
    given, ask = [], encoder._library
    encoder._library = lambda texts: given.extend(texts) or ask(texts)
    draw, tokenizer = random.Random(5), Tokenizer.from_file(path)
    words = ["".join(draw.choices("abdeéiou漢", k=9)) for _ in range(2000)]
    texts = [" ".join(words[at:at + 100]) + draw.choice(["", ".", "!\n", "  "]) for at in range(0, 2000, 100)] + [None, ""]
    for _ in range(2):
        found = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode_column(pa.array(texts, pa.string()))]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert len(given) < 100 and sum(map(len, given)) <= sum(len(text or "") for text in texts)


def test_packed_ids_give_every_token_and_run():
    random = np.random.default_rng(4)
    for size in (0, 1, 8, 513, 4000):
        ids = random.integers(0, 70_000, size).astype("u4")
        packed = token_files.PackedIds(token_files.pack(ids))
        assert packed.run(0, size).tolist() == ids.tolist()
        for at in random.integers(0, size, 20) if size else ():
            assert packed[at] == ids[at] and packed.run(at, min(size, at + 9)).tolist() == ids[at:at + 9].tolist()


def test_token_files_hold_all_documents_in_order(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = by_id(token_files.token_files(docs, path))
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].ids) == (start, ids)
        start += len(ids)


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (1 + k % 40), "big" if k % 3 else ["small", None, "mid"][k % 9 // 3]) for k in range(900)]
    docs = spark.createDataFrame([*rows, (9001, None, "empty"), (9002, "", "big")], "doc_id bigint, text string, source string")
    first, again = (mixing.mix_sources(docs, mixing.cyclic_weights(docs)).toPandas() for _ in range(2))
    assert first.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    sums = first.groupby("source", dropna=False).agg(
        size=("size", "sum"), known=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums.known).all() and first.copies.between(0, 3).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-6 and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert (abs(sums.taken - sums.target) <= 2).all()


def test_mix_fills_the_gap_before_a_very_long_text(spark):
    rows = [(k, "w " * (1 + k % 40), "a") for k in range(6000)] + [(k, "w " * 60_000, "a") for k in range(6000, 6002)]
    rows += [(k, "w " * 100, "b") for k in range(7000, 7900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for seed in range(3):
        found = mixing.mix_sources(docs, mixing.cyclic_weights(docs), seed=seed).toPandas()
        sums = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
        assert (abs(sums.taken - sums.target) <= 50).all(), sums


def test_pipeline_keeps_extra_columns(spark, tmp_path, vocabulary):
    names = ["quality", "score", "predicted", "copy", "copies", "document", "size", "label", "kept"]
    texts = [prose_of(k) if k % 3 else "| # | $ $ | * " * (20 + k) for k in range(90)]
    rows = [(k, text, "en", "ab"[k % 2], len(text or ""), *[k] * len(names)) for k, text in enumerate([*texts, texts[1], None])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                          + ", ".join(f"{name} int" for name in names)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(90)], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs, columns = documents(spark, str(tmp_path)), None
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "test")
        assert columns in (None, docs.columns)
        columns = docs.columns
        assert docs.where(" OR ".join(f"{name} != doc_id" for name in names)).count() == 0
        assert docs.count() > 20
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    assert 90 not in ids and all(k % 3 for k in ids if k < 90)  # neither copies nor junk
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == ids


def prose_of(seed: int) -> str:
    """Made-up sentences."""
    return f"{sentence(1000 + seed, 12).capitalize()}. {sentence(2000 + seed, 90)}."


def test_shards_are_even_and_an_edited_map_moves_little(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "1 + id % 97 AS size").withColumn(
        "virtual_slot", sharding.virtual_slot("doc_id"))
    loads = sharding.slot_loads(rows)
    eight = sharding.edited_map(loads, 8).toPandas()
    shares = eight.groupby("shard").bytes.sum()
    assert len(shares) == 8 and shares.max() - shares.min() <= 0.01 * shares.mean()
    nine = sharding.edited_map(loads, 9, spark.createDataFrame(eight)).toPandas()
    both = eight.merge(nine, on="virtual_slot")
    moved = both[both.shard_x != both.shard_y].bytes_x.sum() / both.bytes_x.sum()
    assert 1 / 9 - 0.02 < moved < 1 / 9 + 0.03  # a ninth of the bytes has to move to the new shard
    placed = sharding.shard_records(rows, spark.createDataFrame(eight)).toPandas()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in placed.groupby("shard"))


def test_quality_rules(docs, texts):
    found = by_id(quality_rules.judge(docs))
    for i, text in texts.items():
        text, words = text or "", WORDS.findall(text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                                        len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[i].kept)


def prose(seed: int, words: int, common: str) -> str:
    """Made-up prose in which every third word is one of the common ones."""
    random = np.random.default_rng(seed)
    rare = sentence(seed, words).split()
    return " ".join(random.choice(common.split()) if k % 3 == 0 else word for k, word in enumerate(rare))


ENGLISH = "the of and to in is that for"


def test_short_texts_are_judged_by_their_words(spark):
    rows = [(k, prose(k, 210, ENGLISH), "en") for k in range(40)]
    rows += [(100, prose(100, 60, ENGLISH), "en"), (101, sentence(101, 60), "en"), (102, sentence(102, 199), "en")]
    found = by_id(quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    assert {i for i, row in found.items() if not row.kept} == {101, 102}


def test_every_language_has_its_own_reference(spark):
    dutch = "het een van dat niet met voor zijn"
    rows = [(k, prose(k, 210, ENGLISH), "en") for k in range(40)] + [(k, prose(k, 210, dutch), "nl") for k in range(40, 80)]
    rows += [(100, sentence(100, 210), "rare"), (101, sentence(101, 210), None), (102, sentence(102, 210), "nl")]
    found = by_id(quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    assert {i for i, row in found.items() if not row.kept} == {102}
    assert {i for i, row in found.items() if row.word_distance is None} == {100, 101}


def test_classifier_learns_and_scores_held_out_documents(spark):
    # Made-up junk: words followed by symbols.
    rows = [(k, sentence(k, 40) if k % 2 else sentence(k, 40).replace(" ", "### "), 300, k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, quality int")
    model = quality_classifier.fit_classifier(table.drop("quality"), table.select("doc_id", "quality"))
    scored = quality_classifier.score_quality(table, model).withColumn("out", quality_classifier.held_out(table.doc_id))
    held = [row for row in scored.collect() if row.out]
    assert len(held) > 50 and np.mean([row.predicted == row.quality for row in held]) > 0.95
    empty = spark.createDataFrame([(1, None, None), (2, "", 0)], "doc_id bigint, text string, n_chars bigint")
    assert all(0 <= row.score <= 1 for row in quality_classifier.score_quality(empty, model).collect())


def test_pairs_by_the_sum_of_squares_equal_the_plain_sum():
    random = np.random.default_rng(2)
    size = quality_classifier.STRUCTURE + quality_classifier.WORD_BUCKETS
    model = quality_classifier.FactorisationMachine(0.3, random.standard_normal(size).astype("f4"),
                                                    random.standard_normal((size, quality_classifier.FACTORS)).astype("f4"))
    places, values = quality_classifier.features("one two three two", 17)
    plain = 0.3 + (model.weights[places] * values).sum() + sum(
        model.vectors[a] @ model.vectors[b] * values[i] * values[j]
        for i, a in enumerate(places) for j, b in enumerate(places) if i < j)
    assert np.isclose(model.scores([(places, values)])[0], 1 / (1 + np.exp(-plain)), atol=1e-5)


def test_language_model_prefers_text_in_order(spark):
    cycle = "one two three four five six seven eight ".split()
    ordered = " ".join(cycle * 30)
    mixed = " ".join(np.random.default_rng(1).permutation(cycle * 30))
    rows = [(k, ordered) for k in range(200)] + [(900, mixed), (901, None), (902, "")]
    found = by_id(lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert found[0].score > found[900].score + 0.5 and found[0].n_words == 240
    assert found[901].score is None and found[902].log_likelihood == 0


def test_an_invented_word_scores_below_a_real_one(spark):
    names = [f"{a}{b}{c}mi" for a in "bdfglkprst" for b in "aeiou" for c in ["ra", "to", "ke", "lu"]]
    texts = [" ".join(f"w{(k * 7 + i) % 900}x" for i in range(60)) + f" {names[k % len(names)]} end" for k in range(1600)]
    invented = texts[5].replace(names[5], "zzyqmi")
    docs = spark.createDataFrame([*enumerate(texts), (9000, texts[5]), (9001, invented), (9002, None)], "doc_id bigint, text string")
    vocabulary = lm_scoring.count_words(docs)
    assert len(vocabulary.named) == lm_scoring.NAMED and len(vocabulary.hashes) > 200
    scores = {row.doc_id: row for row in lm_scoring.score_documents(docs).collect()}
    assert scores[9000].score == pytest.approx(scores[5].score) and scores[9002].score is None
    assert scores[5].score > scores[9001].score + 0.01
    forgetful, steady = lm_scoring.Words(vocabulary, limit=100), lm_scoring.Words(vocabulary)
    for text in texts[:9]:
        assert all(map(np.array_equal, forgetful.windows([text, None]), steady.windows([text, None])))
    # The shares of a class's words make one.
    words = lm_scoring.Words(vocabulary)
    known = {word for text in texts for word in text.split()} - set(vocabulary.named)
    words.learn(list(known))
    codes = np.array([words[word] for word in known])
    classes, steps = codes & 2047, codes >> 11
    shares = np.exp(vocabulary.log_shares(classes, steps))
    assert (abs(np.bincount(classes, shares)[np.unique(classes)] - 1) < 0.1).all()


def test_scores_do_not_depend_on_how_many_counts_are_sent(spark):
    # Made-up words; the counts of those outside the classes of their own range from 1 to 40.
    random = np.random.default_rng(5)
    texts = [" ".join(f"{k}w{k % 7}" for k in (random.exponential(500, 80)).astype(int)) for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[8]), (900, None)], "doc_id bigint, text string").coalesce(1)
    whole, few, none = [sorted(lm_scoring.score_documents(docs, room).collect(), key=lambda row: (row.doc_id, row.score or 0))
                        for room in (lm_scoring.MAX_WORDS, 300, 0)]
    assert 0 < len(lm_scoring.count_words(docs, 300).hashes) <= 300 < len(lm_scoring.count_words(docs).hashes)
    for other in (few, none):
        assert [row[:2] for row in other] == [row[:2] for row in whole]
        assert np.allclose([row.log_likelihood for row in other], [row.log_likelihood for row in whole], rtol=1e-6)


def test_texts_are_taken_apart_once_for_training_and_scoring(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(k, f"one two w{k}") for k in range(50)], "doc_id bigint, text string")
    found = lm_scoring.score_documents(docs.select("doc_id", counted("text").alias("text"))).collect()
    assert [row.n_words for row in found] == [3] * 50
    assert read.value == 2 * 50  # once to count words, once to encode them


def test_chances_of_all_classes_make_one():
    network = lm_scoring.WindowNetwork(20 * lm_scoring.WindowNetwork.start().flat)
    window = np.tile([3, 700, lm_scoring.OUTSIDE, 3], (lm_scoring.CLASSES, 1))
    logs = network.log_probabilities(window, np.arange(lm_scoring.CLASSES)[::-1])
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4) and np.ptp(logs) > 1


def test_slopes_match_small_steps():
    random = np.random.default_rng(7)
    network = lm_scoring.WindowNetwork(lm_scoring.WindowNetwork.start().flat.astype("f8"))
    window, targets = random.integers(0, 40, (30, 4)), random.integers(0, 40, 30)
    slopes = lm_scoring.WindowNetwork(np.zeros_like(network.flat))
    network.log_probabilities(window, targets, slopes)
    for at in np.argsort(-abs(slopes.flat))[:5]:
        ends = []
        for step in (1e-5, -1e-5):
            flat = network.flat.copy()
            flat[at] += step
            ends.append(-lm_scoring.WindowNetwork(flat).log_probabilities(window, targets).mean())
        assert np.isclose((ends[0] - ends[1]) / 2e-5, slopes.flat[at], rtol=1e-3)


def test_tables_without_rows(spark, docs, vocabulary):
    none = docs.where("doc_id < 0")
    labels = none.selectExpr("doc_id", "1 AS quality")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = quality_classifier.fit_classifier(none, labels)
    for result in (exact_dedup.equal_text_groups(none), line_dedup.drop_common_lines(none), quality_rules.judge(none),
                   near_dedup.near_duplicate_groups(none), mixing.mix_sources(none, mixing.cyclic_weights(none)),
                   token_files.token_files(none, path), quality_classifier.score_quality(none, model),
                   lm_scoring.score_documents(none), none.select(byte_bpe.encoder(spark, vocabulary)("text"))):
        assert result.count() == 0
