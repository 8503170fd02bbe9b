"""Text operators against brute force, on small made-up rows with nulls, empty texts, ties and repeats."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import (
    line_duplicates, near_duplicates, packing, personal_data, quality_classifier, quality_rules, queries, sentence_pieces,
    sharding, shingles, similar_embeddings, toxicity,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def made_up_texts() -> list:
    """Made-up documents: a base text, exact and near copies, unrelated, short, empty and null ones."""
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(rng.choice(WORDS, n)) + "."
    base = "\n".join(prose(40) for _ in range(4))
    near = [base.replace(word, "other", 1) for word in ("alpha", "beta", "gamma")]
    return [base, base.upper(), *near, prose(200), prose(60), "two words", "Two  words", "", None, " \n\t", prose(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    """The made-up documents with extra columns whose names operators use themselves."""
    rows = [(i * 3 + 1, text, "en", None if i % 4 == 0 else "web", i, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, component string")


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def lowest_reachable(ids, linked) -> dict:
    found = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, texts, percent):
    def phrases(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: phrases(t) for i, t in texts.items()}
    same = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    expected = lowest_reachable(list(texts), same)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert got == {i: (len(sets[i]), expected[i], expected[i] == i) for i in texts}
    assert len(set(expected.values())) < len(texts) - 4


def test_corpus_keeps_one_of_two_documents_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    # Two changed words, far apart: 90 of 110 shingles are shared, a similarity of 0.82.
    changed = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id bigint, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()] == [1]


@pytest.mark.parametrize(("percent", "rows"), [(80, 3), (80, 5), (85, 5), (95, 5)])
def test_bands_miss_a_pair_at_the_threshold_once_in_10_000_times(percent, rows):
    missed = lambda bands: (1 - (percent / 100) ** rows) ** bands
    assert missed(shingles.bands_needed(percent, rows)) <= 1e-4 < missed(shingles.bands_needed(percent, rows) - 1)


def test_similar_embeddings(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(16)
    vectors = [(centre + 0.2 * rng.standard_normal(16)).tolist() for _ in range(30)] + rng.standard_normal((30, 16)).tolist()
    vectors += [vectors[0], [0.0] * 16, [float("nan")] * 16, [None, *vectors[1][1:]], None, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:61])}
    linked = lambda a, b: a in unit and b in unit and unit[a] @ unit[b] >= 0.9
    ids = range(len(vectors))
    expected = lowest_reachable(list(ids), linked)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_embeddings.similar_embeddings(frame).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids if j != i), expected[i]) for i in ids}


def test_repeated_lines(spark):
    line = "a fairly long line of made-up words that several documents share between them"
    rows = [(2, f"{line}\nown words of the second text\n\n{line}"), (1, f"first text here\n{line}!"), (3, line), (4, None), (5, ""), (6, "\n\n")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_duplicates.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (f"first text here\n{line}!", 0), 2: ("own words of the second text\n", 2), 3: ("", 1), 4: (None, 0),
                   5: ("", 0), 6: ("\n\n", 0)}


@pytest.mark.parametrize(("line", "changed"), [
    ("the quick brown fox jumps over the lazy dog near the river", "the quick brown fox jumps over the lazy dig near the river"),
    ("please read our terms of use and the privacy notice before you order anything from this shop today",
     "please read our terms of use and the privacy policy before you order anything from this shop today"),
    ("быстрая коричневая лиса прыгает через ленивую собаку у реки", "быстрая коричневая лиса прыгает через ленивую собаку у реку"),
])
def test_short_lines_with_one_change_repeat(spark, line, changed):
    frame = spark.createDataFrame([(1, line), (2, f"{changed}\nnothing like it")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_duplicates.remove_repeated_lines(frame).collect()}
    assert got == {1: line, 2: "nothing like it"}


def test_sentence_pieces_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    assert {r["doc_id"]: r["ids"] for r in decoded} == {i: library.encode(t or "") for i, t in texts.items()}
    assert {r["doc_id"]: r["text"] for r in decoded} == {i: t or "" for i, t in texts.items()}


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    model, capacity = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 256
    packed = packing.pack(packing.token_pieces(docs, model, capacity), capacity).cache()
    tokenizer = Tokenizer.from_file(model)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    rebuilt = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        rebuilt.setdefault(r["doc_id"], []).extend(r["ids"])
    assert rebuilt == ids
    lengths = [len(r["ids"]) for r in packing.sequences(packed).collect()]
    assert max(lengths) <= capacity and sum(lengths) == sum(map(len, ids.values()))
    sizes = np.array([r["length"] for r in packed.collect()])
    assert len(lengths) == packing.least_sequences(*np.unique(sizes, return_counts=True), capacity)


def test_least_sequences_counts_large_pieces():
    assert packing.least_sequences(np.array([60]), np.array([7]), 100) == 7


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    text = "ü a.b@c.de, +49 30 1234567, 4111 1111 1111 1111, 4111 1111 1111 1112, card 378282246310005, DE89 3704 0044 0532 0130 00, 10.0.0.256, 10.0.0.1"
    frame = spark.createDataFrame([(text,), (None,), ("",), ("1" * 50_000,)], "text string")
    found = personal_data.personal_data(F.col("text"))
    rows = frame.select(personal_data.span_list(found).alias("spans"), personal_data.masked(F.col("text"), found).alias("masked")).collect()
    assert rows[0]["masked"] == ("ü [email], [phone], [card], 4111 1111 1111 1112, card [short_card], [iban], 10.0.0.256, [ip]")
    assert rows[0]["spans"].startswith("email:2:10,ip:")
    assert [tuple(r) for r in rows[1:]] == [("", None), ("", ""), ("", "1" * 50_000)]


def masks(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in frame.orderBy("i").select(personal_data.masked(F.col("text"), personal_data.personal_data(F.col("text")))).collect()]


def test_accounts_end_where_their_country_says(spark):
    # Made-up account numbers that only pass their checksum.
    after = ["", " BIC COBADEFFXXX", " Thanks", " 12 May", " and"]
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    assert masks(spark, [a + t for a in accounts for t in after]) == ["[iban]" + t for _ in accounts for t in after]


def test_card_words_count_on_both_sides_and_past_other_numbers(spark):
    # Made-up card numbers that only pass their checksum.
    assert masks(spark, [
        "card 378282246310005, 371449635398431", "card no. 12: 378282246310005", "378282246310005 (Amex)",
        "378282246310005 and 40 or more characters later, far away, a card",
    ]) == ["card [short_card], [short_card]", "card no. 12: [short_card]", "[short_card] (Amex)",
           "378282246310005 and 40 or more characters later, far away, a card"]


def test_shards_fit(docs, spark):
    rows = sharding.assign_shards(docs.unionByName(docs), 2_000).collect()
    sizes, counts = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["n_bytes"]
        counts[r["shard"]] = counts.get(r["shard"], 0) + 1
    assert len(rows) == 2 * docs.count()
    assert all(size <= 2_000 or counts[s] == 1 for s, size in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_written_shards_hold_every_row_once(docs, spark, tmp_path):
    rows = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    written = sharding.write_shards(rows, f"{tmp_path}/shards", 2_000)
    assert sorted(map(repr, written.drop("_shard").collect())) == sorted(map(repr, rows.collect()))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    listed = queries.document_shards(spark, str(tmp_path), 2_000)
    assert all("/shards-" in f and "/_shard=s" in f for f in listed.inputFiles())
    found = listed.collect()
    assert len(found) == rows.count()
    assert all(r["shard_bytes"] <= 2_000 or r["shard_bytes"] == r["n_bytes"] for r in found)


def test_quality_verdicts_by_given_fences(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    fences = quality_rules.adaptive_fences(quality_rules.measure(documents))
    closed = fences.withColumn("fences", F.col("fences").withField("word_length.high", F.lit(0.0)))
    assert queries.quality_rule_verdicts(spark, tables, closed).where("kept").isEmpty()
    usual = queries.quality_rule_verdicts(spark, tables)
    assert usual.count() == documents.count() and not usual.where("kept").isEmpty()


def test_quality_rules_drop_odd_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS, 80)) + ("" if i else " ####" * 40), "en" if i % 2 else None, "web") for i in range(80)]
    frame = spark.createDataFrame([*rows, (80, None, "en", "web")], "doc_id bigint, text string, lang string, source string")
    measured = quality_rules.measure(frame)
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(measured, quality_rules.adaptive_fences(measured)).collect()}
    assert {i for i, kept in verdicts.items() if not kept} == {0, 80}


def test_classifiers_on_held_out_documents(spark):
    # Made-up labels: toxic texts hold the word "zorgish" once, poor ones repeat symbols.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        words = rng.choice(WORDS, 60).tolist()
        words[30] = "zorgish" if i % 3 == 0 else words[30]
        rows.append((i, " ".join(w + "#&" * (i % 2) for w in words) + ". The end.", i % 3 == 0, i % 2 == 0))
    frame = spark.createDataFrame([*rows, (300, None, None, None)], "doc_id bigint, text string, toxic boolean, good boolean").cache()
    train = frame.where("doc_id < 200")
    model = toxicity.fit_toxicity(frame, train.select("doc_id", F.col("toxic").cast("int").alias("label")))
    scores = {r["doc_id"]: r for r in toxicity.score_toxicity(frame, model).collect()}
    assert all((scores[i]["score"] >= 0.3) == rows[i][2] for i in range(200, 300))
    assert scores[300]["score"] == 0 and [s["start"] for s in scores[201]["offending"]] == [0]
    stats = quality_classifier.document_statistics(frame)
    fitted = quality_classifier.fit_discriminant(stats.join(train.select("doc_id", F.col("good").cast("int").alias("label")), "doc_id"))
    quality = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(stats, fitted).collect()}
    assert all((quality[i] >= 0.5) == rows[i][3] for i in range(200, 300))


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, docs, tmp_path, empty):
    rows = docs.drop("component").where(~F.lit(empty))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.select("doc_id").collect()}
    assert kept == set() if empty else {1, 16, 19, 28, 31, 34, 37} <= kept


def test_column_names_that_operators_use(spark, tmp_path):
    rows = spark.createDataFrame([(1, "one line of words\nother words here", 7, 8, 9, 10), (2, "one line of words\nsomething else", 7, 8, 9, 10)],
                                 "doc_id long, text string, _id int, _repeats int, _SHARD int, n_removed int")
    cleaned = {r["doc_id"]: r for r in line_duplicates.remove_repeated_lines(rows).collect()}
    assert [(cleaned[i]["text"], cleaned[i]["n_removed"]) for i in (1, 2)] == [("one line of words\nother words here", 0), ("something else", 1)]
    assert all((r["_id"], r["_repeats"]) == (7, 8) for r in cleaned.values())
    written = sharding.write_shards(rows, f"{tmp_path}/shards", 40)
    assert sorted(map(tuple, written.select(rows.columns).collect())) == sorted(map(tuple, rows.collect()))


def test_copy_with_one_new_line_leaves_no_scrap(spark):
    rng = np.random.default_rng(2)
    lines = [" ".join(rng.choice(WORDS, 15)) for _ in range(12)]
    texts = ["\n".join(lines), "\n".join([*lines[:11], "a line of its own"]), "\n".join([*lines[:2], *(" ".join(rng.choice(WORDS, 15)) for _ in range(9))]), None, ""]
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, _removed string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, rows, "").collect()}
    assert kept == {0: texts[0], 2: "\n".join(texts[2].split("\n")[2:]), 3: None, 4: ""}


def test_groups_are_certified(spark, monkeypatch):
    """Several groups need hardly more sequences than one best fit over all pieces, and every piece is placed once."""
    monkeypatch.setattr(packing, "GROUP_PIECES", 500)
    lengths = np.random.default_rng(6).integers(1, 2049, 4000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    packed = packing.pack(pieces, 2048).cache()
    used, least = packing.sequences_used(packed, 2048)
    at_once = len(packing.best_fit(lengths, 2048)[2])
    assert least <= used <= 1.01 * at_once and packed.count() == 4000
    fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert len(fills) == used and all(r["fill"] == r["end"] <= 2048 for r in fills)
    assert packing.sequences_used(packing.pack(pieces.where("length < 0"), 2048), 2048) == (0, 0)


def test_lines_that_differ_by_one_word(spark):
    """Repeated lines against a plain comparison of all pairs of lines."""
    rng = np.random.default_rng(9)
    lines = [" ".join(rng.choice(WORDS, rng.integers(1, 25))) for _ in range(60)]
    lines += [line.replace("a", "A", 1) if i % 3 else line + " more" for i, line in enumerate(lines)]
    rng.shuffle(lines)
    texts = {i: "\n".join(lines[4 * i:4 * i + 4]) for i in range(30)}
    grams = lambda line: {line[k:k + 5] for k in range(max(1, len(line) - 4))}
    placed = [(i, k, grams(line.lower())) for i, text in texts.items() for k, line in enumerate(text.split("\n"))]
    groups = lowest_reachable(range(len(placed)), lambda a, b: 100 * len(placed[a][2] & placed[b][2]) >= 80 * len(placed[a][2] | placed[b][2]))
    expected = {(placed[a][0], placed[a][1]) for a, first in groups.items() if a != first}
    got = line_duplicates.repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], k) for r in got for k in r["repeats"]} == expected


def test_keys_and_shingles_of_lines():
    """Equal lines have equal keys and shingles wherever they stand, also in made-up texts that are not valid UTF-8."""
    texts = ["Some line\n\n \nüber größe, 日本語のテキスト 😀😀", None, "", "ab\nsome line", "日本語のテキスト 😀😀\nAB", b"ab\n\x80"]
    column = pa.array([t.encode() if isinstance(t, str) else t for t in texts], pa.binary())
    row, line, keys, hashes, bounds = shingles.line_shingles(column, 5)
    assert list(zip(row.tolist(), line.tolist(), strict=True)) == [(0, 0), (0, 3), (3, 0), (3, 1), (4, 0), (4, 1), (5, 0), (5, 1)]
    assert all(np.array_equal(a, b) for a, b in zip(shingles.keyed_lines(column), (row, line, keys), strict=True))
    assert keys[0] == keys[3] and keys[2] == keys[5] == keys[6] and len(set(keys.tolist())) == 5
    sets = [set(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert [len(s) for s in sets] == [5, 19, 1, 5, 7, 1, 1, 1] and sets[0] == sets[3] and sets[4] < sets[1]
    assert shingles.line_minhash(hashes, bounds, 64).tolist() == shingles.line_minhash(hashes, bounds, 64, piece=4).tolist()
