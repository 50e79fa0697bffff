"""Each corpus operator against a plain version of itself on made-up rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("rivulet.llm")

from pyspark.sql import functions as F

from rivulet.llm import (components, divergence, jaccard, line_dedup, mixing, neighbours, packing,
                         sharding, site_quality, token_files, toxicity)
from rivulet.llm.tokens import TextEncoder
from tests.llm.corpus import LOWER, SCHEMA, WORD, rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] for r in rows()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_shuffled_whole_and_stable(docs, texts, empty):
    got = sharding.shuffle_into_shards(docs, n_shards=4, bucket_bytes=2_000).toPandas()
    assert {(i, t) for i, t in zip(got.doc_id, got.text.where(got.text.notna(), None))} == set(texts.items())
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    again = sharding.shuffle_into_shards(docs.repartition(5), n_shards=4, bucket_bytes=2_000).toPandas()
    place = ["doc_id", "shard", "slot"]
    assert got[place].sort_values("doc_id").values.tolist() == again[place].sort_values("doc_id").values.tolist()
    grown = docs.select(sharding.shard_of("doc_id", 4).alias("a"), sharding.shard_of("doc_id", 5).alias("b"))
    assert grown.where("a <> b and b <> 4").count() == 0
    assert sharding.shuffle_into_shards(empty).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("min_docs", [2, 10])
def test_common_lines_go(docs, texts, keep_first, min_docs):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    found = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            found[key(line)].add(i)
    seen, expected = set(), {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            k = key(line)
            common = k and len(found[k]) >= min_docs
            if not common or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        expected[i] = "\n".join(kept)
    got = line_dedup.drop_common_lines(docs, min_docs, keep_first=keep_first).collect()
    assert {r.doc_id: r.text or "" for r in got} == expected
    assert {r.size for r in got} == {"x"}


def test_a_line_common_to_most_documents_spans_partitions(spark):
    many = spark.range(3_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("same line\nown "), F.col("id").cast("string")).alias("text"))
    got = line_dedup.drop_common_lines(many, 10).agg(F.sum("n_dropped"), F.max("text")).first()
    assert got[0] == 3_000 and got[1] == "own 999"
    first = line_dedup.drop_common_lines(many, 10, keep_first=True).where("n_dropped = 0").collect()
    assert [r.doc_id for r in first] == [0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library_and_survive_packing_and_files(spark, docs, texts, empty, tmp_dir, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}

    pieces = packing.pack(docs, path, capacity=64).toPandas().sort_values(["doc_id", "start"])
    rebuilt = pieces.groupby("doc_id").ids.apply(lambda x: np.frombuffer(b"".join(x), "<u4").tolist())
    assert rebuilt.to_dict() == ids
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum() - placed.obj.length == placed.obj.offset).all()
    assert placed.length.sum().max() <= 64

    token_files.write_tokens(docs, f"{tmp_dir}/tokens", path, block_tokens=500)
    start = 0
    for r in token_files.read_tokens(spark, f"{tmp_dir}/tokens").orderBy("doc_id").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids[r.doc_id])
        start += r.n_tokens
    block = spark.read.parquet(f"{tmp_dir}/tokens").orderBy("shard", "first").first().asDict()
    whole = np.concatenate([ids[i] for i in block["doc_ids"]])
    assert token_files.decode_range(block, 17, 40).tolist() == whole[17:57].tolist()
    assert packing.pack(empty, path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = np.random.default_rng(5)
    # Made-up texts with white space, breaks and marks in every order.
    parts = ["a", "The", "ß", "é", "́", " ", " ", "\n", "\t", "\r", ".", "!", "'s", "1", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 5_000)]
    small = TextEncoder(path, max_words=50)  # forgets words between calls
    got = [x for i in range(0, len(texts), 100) for x in small.encode(texts[i:i + 100])]
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_multisets_fill_sequences_as_well_as_any():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths, room = rng.integers(1, 30, 8), 50
        sums = {0}
        for x in lengths.tolist():
            sums |= {s + x for s in sums if s + x <= room}
        found = packing.fullest_multiset(Counter(lengths.tolist()), room)
        assert sum(k * n for k, n in found.items()) == max(sums)
        assert not found - Counter(lengths.tolist())


def test_text_statistics(docs, texts):
    for r in divergence.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeats = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        dup = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines)) if len(lines) < 500 else 0
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), dup, len(repeats))


def test_texts_without_common_words_diverge(spark):
    rng = np.random.default_rng(2)

    def text(common):  # made up: invented words, with or without common ones between them
        words = ["".join(rng.choice(list("aeinorst"), rng.integers(2, 9))) + "q" for _ in range(300)]
        places = rng.choice(300, common, replace=False)
        for i, word in zip(places, rng.choice(divergence.COMMON_WORDS[:20], common)):
            words[i] = word
        return " ".join(words)

    made = [(i, text(0 if i % 10 == 0 else 3 if i % 10 == 1 else 80), "en") for i in range(60)]
    judged = divergence.judge(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.diverges for r in judged.collect()} == {i: i % 10 < 2 for i in range(60)}


def test_sources_come_near_their_targets(spark, docs, empty):
    got = mixing.mix(docs.drop("size")).toPandas()
    sizes = got.groupby(got.source.fillna("~"))["size"].sum()
    weights = dict(zip(sorted(sizes.index), [5, 2, 1, 5, 2]))
    budget, target, open_ = 1.5 * sizes.sum(), {}, set(sizes.index)
    while open_:
        level = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} if full else {s: level * weights[s] for s in open_}
        open_ = open_ - full if full else set()
    for source, rows_ in got.groupby(got.source.fillna("~")):
        assert rows_.target.iloc[0] == pytest.approx(target[source])
        assert abs((rows_["size"] * rows_.copies).sum() - target[source]) <= rows_["size"].max()
    assert got.copies.max() <= 2
    assert mixing.mix(empty).count() == 0


def test_groups_of_similar_documents_equal_brute_force(docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    for block in (2_000_000, 300):  # the second joins clusters block by block
        got = jaccard.near_duplicates(docs, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == \
            {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard.near_duplicates(empty).count() == 0


def test_small_sets_meet_in_subsets(spark):
    words = [f"w{i}" for i in range(14)]
    made = [" ".join(words[a:b]) for a in range(3) for b in range(a + 5, 15)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in made]
    group = list(range(len(made)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group))


def test_components_of_a_long_path(spark):
    path = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = components.components(path)
    assert got.count() == 200 and got.select("component").distinct().collect()[0][0] == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    points = centres[rng.integers(0, 20, 600)] + 0.4 * rng.normal(size=(600, 16))
    points[7] = points[3]
    made = [(i, p.tolist()) for i, p in enumerate(points)]
    made += [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16)]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0"), block=250).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    found = 0
    for q, near in got.groupby("query_id"):
        cosine = unit @ unit[q]
        cosine[q] = -2
        found += len(set(near.vec_id) & set(np.argsort(-cosine)[:5]))
        assert near.score.to_numpy() == pytest.approx(cosine[near.vec_id])
    assert got.query_id.nunique() == 12 and found >= 0.9 * 60


def test_quality_and_toxicity_on_held_out_labels(spark, data_root):
    def table(name):
        return spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))

    docs, labels = table("documents"), table("labels")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    scored = site_quality.score(docs, labels.where(~held)).join(labels.where(held), "doc_id").toPandas()
    assert (scored.accepted == (scored.quality == 1)).mean() > 0.97
    model = toxicity.train(docs, labels.where(~held))
    scored = toxicity.score(docs, model).join(labels.where(held), "doc_id").toPandas()
    caught = scored.score >= 0.5
    assert caught[scored.toxic == 0].mean() < 0.05 and caught[scored.toxic == 1].mean() > 0.4


def test_toxic_words_of_many_forms_are_learned():
    rng = np.random.default_rng(4)

    def texts(n, stem):  # made up: each form of the marking word is rare
        def word():
            return "".join(rng.choice(list("aeioustrnl"), 5))
        return [" ".join(stem + word() if stem and i % 12 == 0 else word() for i in range(60))
                for _ in range(n)]

    dictionaries = toxicity.train_dictionaries(texts(60, "grumfbex"), texts(240, ""))
    toxic, ordinary = (toxicity.saved_bytes(pa.array(texts(40, stem)), dictionaries)[:, 0]
                       for stem in ("grumfbex", ""))
    assert np.quantile(toxic, 0.1) > np.quantile(ordinary, 0.9)


def test_scores_of_odd_rows(docs, texts, empty):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    assert site_quality.score(docs, labels).count() == len(texts)
    assert site_quality.score(docs, labels.limit(0)).where("not accepted").count() == 0
    assert site_quality.score(empty, labels).count() == 0
    model = toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert toxicity.score(docs, model).where("score < 0.5").count() == len(texts)
    assert zlib.crc32(model.toxic) == zlib.crc32(b" ")
