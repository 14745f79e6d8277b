"""Corpus operators against brute force on small, odd tables (all texts are made up for the tests)."""

import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stellate.llm import contamination, embeddings, languages, lines, near_duplicates, pages, pieces, quality, repeats, secrets
from stellate.llm.words import mix

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [(1, None), (2, ""), (3, "\n"), (4, "a"), (None, "A lonely line without an id"), (6, "a" * 5000), (7, "é😀 " * 60), (8, "x y\n" * 300)]


def test_repeated_bytes_match_brute_force(rows_of):
    shared = prose(60, 1)
    rows = ODD + [(10 + i, prose(30, 10 + i) + shared[i * 7:] + prose(25, 50 + i)) for i in range(12)] + [(30, shared), (31, shared)]
    got = {r.doc_key: r for r in repeats.without_repeats(rows_of(rows)).collect()}
    seen = set()
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - repeats.LENGTH + 1):
            part = data[at:at + repeats.LENGTH]
            if part in seen:
                gone[at:at + repeats.LENGTH] = True
            seen.add(part)
        key = doc if doc is not None else min(got)
        assert bytes(got[key].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes(), doc
        assert len(got[key].spans) == 2 * np.count_nonzero(np.diff(gone, prepend=False) & gone)
    assert repeats.without_repeats(rows_of([])).count() == 0


def test_repeated_rows_are_one_document(rows_of):
    shared = prose(60, 1)
    rows = [(10 + i, prose(30, 10 + i) + shared[i * 7:] + prose(25, 50 + i)) for i in range(12)] + [(None, prose(40, 90)), (40, shared)]
    once = {r.doc_key: bytes(r.kept) for r in repeats.without_repeats(rows_of(rows)).collect()}
    twice = repeats.without_repeats(rows_of(rows + rows)).collect()
    assert len(twice) == 2 * len(rows) and all(bytes(r.kept) == once[r.doc_key] for r in twice)
    assert once[10] == rows[0][1].encode() and once[40] == b""


def test_texts_without_an_id_keep_their_own_bytes(rows_of):
    shared = prose(40, 1)
    texts = [f"{prose(30, 1000 + i)} {i}" for i in range(1500)]
    rows = [(None, t) for t in texts] + [(None, shared + prose(20, i)) for i in range(300)] + [(1, shared)]
    kept = [bytes(r.kept).decode() for r in repeats.without_repeats(rows_of(rows)).collect()]
    assert set(texts) <= set(kept) and sum(k.startswith(shared) for k in kept) == 1 and "" in kept


def test_segment_hashes_use_all_bits():
    whole = repeats.segments(np.frombuffer(prose(3000, 8).encode(), np.uint8))[1].view(np.uint64)
    assert len(whole) > 100 and np.bitwise_or.reduce(whole) == np.uint64(2**64 - 1)


def test_frequent_anchors_are_compared_in_portions(monkeypatch):
    passage, names = prose(50, 1), ["lead", "part", "doc_key", "text_hash", "start"]
    texts = [(prose(20, i) + passage + prose(30, 100 + i % 50)).encode() for i in range(600)]
    places = [[int(s << 14 | (a - s) << 7 | n) for _, _, s, n, a in zip(*repeats.segments(np.frombuffer(t, np.uint8)))] for t in texts]
    docs = pa.record_batch([pa.array([zlib.compress(t) for t in texts]), pa.array(range(600)), pa.array([0] * 600), pa.array(places)],
                           ["packed", "doc_key", "text_hash", "places"])
    rows = pa.Table.from_batches(repeats._suffixes([docs])).sort_by([(n, "ascending") for n in names]).combine_chunks()
    sizes, compare = [], repeats.later_equals
    monkeypatch.setattr(repeats, "_TOGETHER", 100)
    monkeypatch.setattr(repeats, "later_equals", lambda strings: sizes.append(len(strings)) or compare(strings))
    gone, seen, half = [np.zeros(len(t), bool) for t in texts], set(), len(rows) // 2
    found = [r for part in (rows[:half], rows[half:]) for b in repeats._compare(part.to_batches(max_chunksize=40)) for r in b.to_pylist()]
    for r in sorted(found, key=lambda r: (r["doc_key"], r["start"])):
        if r["string"] is None or r["string"] in seen:
            gone[r["doc_key"]][r["start"]:r["end"]] = True
        seen.add(r["string"])
    assert max(sizes) < 100 + 2 * 40
    seen = set()
    for text, got in zip(texts, gone):
        want = np.zeros(len(text), bool)
        for at in range(len(text) - repeats.LENGTH + 1):
            part = text[at:at + repeats.LENGTH]
            want[at:at + repeats.LENGTH] |= part in seen
            seen.add(part)
        assert (got == want).all()


def test_repeats_do_not_depend_on_partitions(spark, rows_of):
    passage = prose(50, 1)
    docs = rows_of([(i, prose(20, i) + passage + prose(30, 100 + i % 50)) for i in range(300)])
    want = {r.doc_key: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        assert {r.doc_key: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == want
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _sql(sql, **tables):
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame.toPandas())
    return {r[0]: r for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_line_and_benchmark_queries_match_sql(spark, data_root, folder):
    for query, sql in ((lines.repeated_lines, lines.REPEATED_LINES_SQL), (contamination.benchmark_contamination, contamination.BENCHMARK_CONTAMINATION_SQL)):
        con = duckdb.connect()
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{folder}/{name}.parquet'")
        assert {tuple(r) for r in query(spark, f"{data_root}/{folder}").collect()} == set(con.execute(sql).fetchall())


def test_lines_keep_first_holder(rows_of):
    text = "Shared line of text\nown line number %d\nshort\n  SHARED line of text\t"
    docs = rows_of(ODD + [(i, text % i) for i in range(20, 60)] + [(20, text % 20)])
    got = {}
    for r in lines.drop_repeated_lines(docs).collect():
        got.setdefault(r.row.doc_id, []).append(r)
    assert [r.row.text for r in got[20]] == [text % 20] * 2
    assert got[41][0].row.text == "own line number 41\nshort" and (got[41][0].n_lines, got[41][0].n_dropped) == (4, 2)
    assert got[1][0].row.text == "" and got[1][0].n_lines == 1 and got[8][0].n_dropped == 0
    assert lines.drop_repeated_lines(rows_of([])).count() == 0


def test_contamination_of_odd_rows(spark, rows_of):
    item = prose(14, 3)
    items = spark.createDataFrame([("b", item), ("a", item), ("short", "Two Words"), ("none", None), (None, "!!")], "item_id string, text string")
    docs = rows_of(ODD + [(20, f"start {item.upper()} end"), (21, "say two, words now"), (22, item.rsplit(" ", 5)[0]), (23, "two"), (20, "another")])
    got = {(r.doc_key, r.n_words): r for r in contamination.contaminated_words(docs, items).collect()}
    assert got[20, 16].n_hit == 14 and got[20, 16].item_ids == ["a", "b"] and got[20, 1].n_hit == 0
    assert got[21, 4].n_hit == 2 and got[21, 4].item_ids == ["short"]
    assert got[22, 9].n_hit == 0 and got[23, 1].n_hit == 0 and got[1, 0].item_ids == []
    assert contamination.contaminated_words(rows_of([]), items).count() == 0
    assert contamination.contaminated_words(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_match_all_pairs(rows_of):
    rows, base = list(ODD), prose(120, 7).split()
    for i in range(60):
        words, rng = list(base), random.Random(i)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, prose(80, 300 + i)) for i in range(20)] + [(300, prose(80, 300)), (301, ""), (302, "same words " * 200), (303, "same words " * 230)]
    bags = {}
    for doc, text in rows:
        words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()
        size = min(5, len(words))
        bags[doc] = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if size else text or ""
    group = {doc: doc for doc in bags}
    for a in bags:
        for b in bags:
            x, y = bags[a], bags[b]
            alike = x == y if isinstance(x, str) or isinstance(y, str) else (x & y).total() >= 0.8 * (x | y).total()
            if alike and group[a] != group[b]:
                low, high = sorted((group[a], group[b]), key=lambda k: (k is not None, k))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_groups(rows_of(rows)).collect()
    none = min(r.doc_key for r in got)
    assert {r.doc_key: r.group_key for r in got} == {none if k is None else k: none if v is None else v for k, v in group.items()}
    assert near_duplicates.near_duplicate_groups(rows_of([])).count() == 0


def test_near_duplicates_keep_different_texts_under_one_id(rows_of):
    x, y, z = prose(100, 1), prose(100, 2), prose(100, 3)
    rows = [(7, x), (7, y), (3, x + " end"), (9, y + " end"), (None, z), (None, z + " end")]
    got = near_duplicates.near_duplicate_groups(rows_of(rows)).collect()
    none = min(r.doc_key for r in got)
    assert sorted((r.doc_key, r.group_key, r.kept) for r in got) == [
        (none, none, False), (none, none, True), (3, 3, True), (7, 3, False), (7, 7, True), (9, 7, False)]


def test_signatures_estimate_weighted_similarity():
    items = mix(np.arange(1, 401, dtype=np.uint64))
    rng = np.random.default_rng(1)
    x, y = rng.integers(1, 40, 300), rng.integers(1, 40, 300)
    a, b = near_duplicates.bag_signature(items[:300], x, 4096), near_duplicates.bag_signature(items[100:], y, 4096)
    full = np.zeros((2, 400))
    full[0, :300], full[1, 100:] = x, y
    assert abs((a == b).mean() - full.min(axis=0).sum() / full.max(axis=0).sum()) < 0.03


def test_pieces_equal_the_library_and_decode(rows_of):
    import sentencepiece
    proc = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = ODD + [(20, "  two  blanks " + " " * 40 + "x\n\n\ty"), (21, "The tokenizer's e.g. 1234 (x+y)==z; </s> <0x0A>"), (22, prose(500, 4))]
    out = pieces.decode_pieces(pieces.encode_pieces(rows_of(rows))).collect()
    for r in out:
        assert r.token_ids == proc.encode(r.text or "") and r.decoded == (r.text or "")
    assert pieces.encode_pieces(rows_of([])).count() == 0
    assert pieces.encode_and_decode(rows_of(rows)).collect() == out


def test_secrets_match_plain_search(rows_of):
    import re
    # Invented credentials in the shapes that the rules look for.
    texts = ['é api_key = "abcdef123" and SECRET:token:zzzzzzz', "AKIA" + "A1" * 9 + " AKIASHORT", "0" * 24 + " " + "f" * 23,
             "password=short password: longer-one", "tokentoken=x=yyyyyyy 😀 passwd='a.b/c+d=='"]
    got = {r.doc_key: r.spans for r in secrets.find_secrets(rows_of(ODD + list(enumerate(texts, 20)))).collect()}
    for doc, text in enumerate(texts, 20):
        want = sorted((m.start(), i, m.end()) for i, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text, re.ASCII)
                      if len(m[rule.group]) >= rule.least)
        assert [(s.start, s.order, s.end) for s in got[doc]] == want
    assert got[1] == [] and secrets.find_secrets(rows_of([])).count() == 0
    assert secrets.required_strings(secrets.RULES[0].pattern) == {"password", "passwd", "secret", "token", "apikey", "api_key"}
    assert not secrets.required_strings("[0-9a-f]+")


def test_main_text_of_pages():
    article = "<h1>A &amp; B</h1><p>First <b>bold\n  text</b> here.<p>Second<br>line</p>"
    page = (f"<html><head><title>T</title><script>x='</p>'</script></head><body><header>Top</header><nav><a href=x>Home</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><article>{article}<div class=ad>Buy now</div></article>"
            "<section id=comments><p>Nice post, I liked it a lot and will return.</p></section><form>Mail <input></form><footer>(c)</footer></body></html>")
    assert pages.main_text(page) == "A & B\nFirst bold text here.\nSecond line"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("<div><p>" + "word " * 60 + "</div>") == ("word " * 60).strip()
    assert pages.main_text("<article>" + "<p>some words</p>" * 5000).count("\n") == 4999


def test_main_text_of_pages_with_frame_words_and_open_heads():
    text = "The river rose by two metres during the night and flooded the lower part of the old town."
    for page in (f"<body class='has-sidebar'><p>{text}</p></body>", f"<body><article class='post ad-free'><p>{text}</p></article></body>",
                 f"<div class='page with-sidebar'><div class=sidebar>Latest</div><p>{text}</p></div>",
                 f"<html><head><title>T</title><body><p>{text}</p></body></html>", f"<head><title>T</title><meta charset=utf-8><p>{text}</p>",
                 f"<head><title>T</title>{text}"):
        assert pages.main_text(page) == text, page


def test_main_text_keeps_short_blocks_outside_the_frame():
    menu, end = "<nav><a href=a>Home</a></nav><div><a href=b>About us</a></div>", "<footer>(c)</footer>"
    assert pages.main_text(f"<body>{menu}<h1>Closed today</h1><p>We open again on Monday.</p>{end}</body>") == "Closed today\nWe open again on Monday."
    items = [f"{n} eggs" for n in range(2, 14)]
    got = pages.main_text(f"<body>{menu}<p>{'word ' * 30}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{'more ' * 30}</p>{end}</body>")
    assert got.split("\n")[1:-1] == items


def test_minimum_cut_has_the_least_cost():
    rng = random.Random(2)
    for _ in range(40):
        n = rng.randint(1, 8)
        gain = [rng.randint(-9, 9) for _ in range(n)]
        ties = [(a, b, rng.randint(0, 6)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(keep):
            return sum(abs(g) for g, k in zip(gain, keep) if k == (g < 0)) + sum(w for a, b, w in ties if keep[a] != keep[b])
        assert cost(pages.minimum_cut(gain, ties)) == min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 64))
    vectors = [(i, (centres[i % 40] + 0.12 * rng.normal(size=64) * (i >= 40)).tolist()) for i in range(400)]
    vectors += [(500, vectors[0][1]), (501, None), (502, [0.0] * 64), (503, [float("nan")] * 64), (504, [1.0, None]), (None, [1.0, 2.0]), (505, [2.0, 4.0])]
    got = {r.vec_key: r for r in embeddings.near_embeddings(spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<float>, code string")).collect()}
    usable = np.array([v for _, v in vectors[:401]], np.float32).astype(float)
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    links = (usable @ usable.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[k].n_links for k, _ in vectors[:401]])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[k].n_links == 0 and got[k].component_key == k for k in (501, 502, 503, 504)) and got[505].n_links == 1
    assert embeddings.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_embedding_links_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(6)
    for size in (64, 128):
        x, y = rng.normal(size=(2, 1500, size))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(axis=1, keepdims=True) * x
        y /= np.linalg.norm(y, axis=1, keepdims=True)
        cosine = rng.uniform(0.901, 0.92, (1500, 1))
        vectors = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * y])
        got = embeddings.near_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
        assert got.where("n_links > 0").count() > 0.95 * len(vectors)


@pytest.mark.parametrize("size", [128, 768])
def test_embeddings_with_a_common_direction(spark, monkeypatch, size):
    """Vectors with a median cosine of 0.5: near pairs are found, and few others are compared."""
    rng = np.random.default_rng(size)
    x, y, shared = rng.normal(size=(800, size)), rng.normal(size=(800, size)), rng.normal(size=size)
    x, y, shared = (v / np.linalg.norm(v, axis=-1, keepdims=True) for v in (x, y, shared))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    own = rng.uniform(0.803, 0.84, (800, 1))
    vectors = np.concatenate([x, own * x + np.sqrt(1 - own**2) * y / np.linalg.norm(y, axis=1, keepdims=True)]) + shared
    compared, close = spark.sparkContext.accumulator(0), embeddings._close

    def count(least):
        def run(batches):
            for batch in batches:
                compared.add(len(batch))
                yield from close(least)([batch])
        return run

    monkeypatch.setattr(embeddings, "_close", count)
    got = embeddings.near_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit[:800] * unit[800:]).sum(axis=1) >= 0.9
    assert linked.mean() > 0.5 and np.median(unit[:400] @ unit[400:800].T) > 0.4
    assert got.where("n_links > 0").count() > 0.9 * 2 * linked.sum()
    assert compared.value - 800 < 0.01 * len(vectors) ** 2 / 2


def test_rows_that_repeat_id_and_text_keep_one(rows_of):
    text = prose(80, 3)
    got = near_duplicates.near_duplicate_groups(rows_of([(1, text), (1, text), (2, text), (3, ""), (3, ""), (None, "x"), (None, "x")])).collect()
    assert len(got) == 7 and sorted(r.group_key for r in got if r.kept)[1:] == [1, 3]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    texts = rng.integers(97, 110, (5, languages.SPAN)).astype(np.uint8)
    target = np.array([0, 1, 2, 1, 0])
    model = languages.LanguageModel(["a", "b", "c"], *(rng.normal(0, 0.3, s) for s in (
        (2, 256, 3 * languages.UNITS), (2, languages.UNITS, 3 * languages.UNITS), (2, languages.UNITS, 3), (3,))))

    def loss():
        return -np.log(model.run(texts)[0].astype(float)[:, np.arange(5), target]).mean()
    slopes = languages._slopes(model, texts, target)
    for weight, slope, at in zip((model.bytes, model.state, model.out, model.bias), slopes, ((1, 99, 3), (0, 2, 18), (1, 3, 2), (1,))):
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        down = loss()
        weight[at] += 1e-3
        assert abs((up - down) / 2e-3 - slope[at]) < 1e-3 + 0.02 * abs(slope[at])


def test_language_and_quality_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = languages.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    got = quality.document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out").toPandas()
    assert (got.quality == got.predicted).mean() > 0.95 and got.score.between(0, 1).all()


def test_quality_tells_texts_by_their_words():
    rng = random.Random(3)
    plain, spam = ([w for w in WORDS if len(w) == 5][i::2] for i in range(2))
    good = np.arange(600) % 2 == 0
    texts = [" ".join(rng.choice(plain if ok or rng.random() < 0.7 else spam) for _ in range(60)).capitalize() + "." for ok in good]
    features = [quality.text_features(t) for t in texts]
    grams = np.unique(np.concatenate([found for found, _ in features]))
    model = quality.fit_quality(grams, [quality.known_places(grams, *f) for f in features[:400]], good[:400])
    assert ((model.score(texts[400:]) > 0.5) == good[400:]).mean() > 0.95


def test_quality_features_of_a_long_text_count_each_block_once():
    text = "Good plain words. " * 40_000
    gram, share = quality.text_features(text)
    assert (np.diff(gram) > 0).all() and share.max() == 1 and share.min() >= 1 / (len(text) // quality.BLOCK + 1)
    model = quality.QualityModel(gram, np.ones(len(gram)), np.ones(len(gram)), 0.0, 1.0, 0.0)
    assert model.score([text, "", None])[0] > 0.5 == model.score([None])[0]


def test_models_on_odd_rows(spark, rows_of):
    docs = rows_of(ODD)
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = docs.select(quality.quality_score(quality.train_quality(docs, none))("text").alias("s")).collect()
    assert len(scores) == len(ODD) and all(r.s == 0.5 for r in scores)
    found = docs.select("text", languages.language_of(languages.train_languages(docs))("text").alias("f")).collect()
    assert {r.f.lang for r in found if not r.text or not r.text.strip()} == {"und"}
    assert languages.train_languages(rows_of([])).predict(["abc"])[0] == ["und"]


def test_pipeline_runs_on_odd_rows(spark, data_root, rows_of):
    import corpus_pipeline
    docs = rows_of(ODD + [(20, prose(100, 1)), (21, prose(100, 1))])
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns[:len(before)] == before
    assert {r.doc_id for r in docs.collect()} <= {d for d, _ in ODD} | {20}
