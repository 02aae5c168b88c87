"""The corpus operators against plain-Python versions on small texts that the tests build."""

from __future__ import annotations

import hashlib
import io
import os
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from finmart.llm import (
    components,
    language_model,
    line_rules,
    mixing,
    nearest,
    ngram_join,
    packing,
    quality_model,
    repeated_text,
    token_counts,
    warc,
)
from finmart.llm.scratch import settle

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ba", "co", "di", "fu", "ge", "ha", "ki", "lo", "mü", "ne", "pa", "ro"]


def prose(rng: np.random.Generator, n: int) -> str:
    """Invented sentences of ``n`` words."""
    made = ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 or i == n - 1 else "") for i, w in enumerate(made))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, short, blank, odd and long texts."""
    rng = np.random.default_rng(3)
    made: dict[int, str | None] = {i: prose(rng, 120) for i in range(20)}
    passage = prose(rng, 90)
    for i in range(20, 26):
        made[i] = f"{prose(rng, 40)}\n{passage}\n{prose(rng, 30)}"
    for i in range(26, 32):
        near = made[1].split(" ")
        near[int(rng.integers(len(near)))] = "changed"
        made[i] = " ".join(near)
    made |= {32: None, 33: "", 34: " \t\n", 35: "one", 36: "One", 37: "a b", 38: made[2], 39: made[2].upper(),
             40: prose(rng, 9000), 41: "again and " * 300, 42: "x" * 900, 43: "é 　 \U0001f600 <|endoftext|> it's 12"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those the operators add."""
    rows = [(i, t, "x", -1, -1.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, rate double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_word_pieces_match_greedy_splits(docs, texts, empty):
    pieces = ["▁", "▁ba", "▁bac", "b", "ba", "a", "co", "o", "dif", "d", "i", "▁codi", "▁codifu", "e", "ge", "lone", "l", "n"]
    known = set(pieces)

    def greedy(word: str) -> int:
        rest, count = "▁" + word, 0
        while rest:
            fit = next((n for n in range(len(rest), 0, -1) if rest[:n] in known), 0)
            if not fit:
                return 1
            rest, count = rest[fit:], count + 1
        return count

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, pieces).collect()}
    assert got == {i: (len(w := WORD.findall(t or "")), sum(map(greedy, w))) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, pieces).count() == 0


def test_rule_measures_match_plain_counts(docs, texts, empty):
    for row in line_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert row.kept == (not row.base_failed)
    assert line_rules.clean_documents(empty).columns == empty.columns


def test_failing_lines_reject_a_document(spark):
    good = "A plain sentence that says something and ends as it should. " * 8
    menu = "Home | News | Sport | Weather | Contact us | About this site\n" * 12
    rows = [(1, good), (2, good + "\n" + menu[:61]), (3, menu + good[:60]), (4, " ".join(f"w{i}##" for i in range(80)))]
    kept = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"), max_repeated_percent=100)
    assert {r.doc_id: r.kept for r in kept.collect()} == {1: True, 2: True, 3: False, 4: False}


def test_failing_lines_are_taken_out_of_kept_documents(spark):
    good = "A plain sentence that says something and ends as it should. " * 8
    menu, notice = "Home | News | Sport | Weather | Contact us", "All rights reserved."
    rows = [(1, f"{menu}\n{good}\n\n{good}\n{notice}", "a"), (2, f"\n{good}\n \n", "b"), (3, notice, "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in line_rules.judge(table, max_repeated_percent=100).collect()}
    assert {i: r.clean_text for i, r in judged.items()} == {1: f"{good}\n\n{good}", 2: rows[1][1], 3: ""}
    assert [judged[i].lost_chars for i in (1, 2, 3)] == [len((menu + notice).replace(" ", "")), 0, 18]
    varied = " ".join(f"Sentence number {i} says thing {i * 7}." for i in range(30))
    page = spark.createDataFrame([(1, f"{menu}\n{varied}\n{notice}", "a")], table.schema)
    assert [tuple(r) for r in line_rules.clean_documents(page).collect()] == [(1, varied, "a")]


def test_near_copy_groups_match_all_pairs(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copy_groups(docs, 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.near_copy_groups(empty).count() == 0


def test_blocks_of_variants_are_linked_as_all_pairs(spark, monkeypatch):
    """Many variants of one text, most of them near the threshold, over several blocks."""
    rng = np.random.default_rng(8)
    base = prose(rng, 80).split(" ")
    made = {}
    for i in range(150):
        words = list(base)
        for at in rng.integers(0, 80, rng.integers(1, 5)):
            words[at] = f"v{rng.integers(40)}"
        made[i] = words
    sets = {i: {tuple(w[k:k + 4]) for k in range(77)} for i, w in made.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert 5 < len(set(group.values())) < 145
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 30)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in made.items()], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.near_copy_groups(docs, 4, 85).collect()}
    assert got == group


def test_sets_mostly_of_own_shingles_have_no_partner(spark):
    made = {1: range(10), 2: range(2, 12), 3: range(3, 103), 4: range(200, 210)}
    sets = spark.createDataFrame([(i, list(e)) for i, e in made.items()], "set long, shingles array<long>")
    kept = ngram_join.with_possible_partner(sets, 80)
    assert {r.set: r.shingles for r in kept.collect()} == {i: list(made[i]) for i in (1, 2)}
    # a task for every range of shingles would return a row for every set, so rows would grow with the square
    assert "FlatMapGroupsInArrow" not in kept._jdf.queryExecution().toString()


def test_overlaps_match_set_intersections(monkeypatch):
    monkeypatch.setattr(ngram_join, "RARE_SETS", 4)
    monkeypatch.setattr(ngram_join, "PRODUCT_COLUMNS", 7)
    rng = np.random.default_rng(2)
    sets = [rng.choice(60, n, replace=False) for n in (0, 1, 5, 20, 40, 60, 12, 0, 33)]
    got = ngram_join.overlaps(np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, b in ((a, b) for a in range(9) for b in range(9) if a != b):
        assert got[a, b] == len(set(sets[a]) & set(sets[b]))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (139, 101)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("sorted_places", [20_000, 2])
def test_repeated_passages_match_all_strings(docs, texts, empty, sorted_places):
    body = {i: (t or "").encode() for i, t in texts.items()}
    often = Counter(b[k:k + 400] for b in body.values() for k in range(len(b) - 399))
    for row in repeated_text.with_repeated_spans(docs, 400, sorted_places).collect():
        covered = set()
        for k in range(len(b := body[row.doc_id]) - 399):
            if often[b[k:k + 400]] > 1:
                covered.update(range(k, k + 400))
        edges = sorted(k for k in covered if k - 1 not in covered), sorted(k + 1 for k in covered if k + 1 not in covered)
        assert [(s.start, s.stop) for s in row.spans] == list(zip(*edges, strict=True))
    assert repeated_text.remove_repeats(empty).columns == empty.columns


def test_common_phrase_is_no_anchor(spark, monkeypatch):
    """Texts that share only a phrase are told apart without counting each of their strings."""
    rng = np.random.default_rng(5)
    phrase = prose(rng, 20)
    made = [" ".join(f"{prose(rng, 4)} {phrase}" for _ in range(20)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    places = repeated_text.find_anchors(docs.withColumnRenamed("doc_id", "doc"), 400)
    assert places.groupBy("anchor").count().where("count > 20").count() > 0
    counted, count = [], repeated_text.counted_spans
    monkeypatch.setattr(repeated_text, "counted_spans", lambda around, length: counted.append(around.count()) or count(around, length))
    marked = repeated_text.with_repeated_spans(docs, 400, 20)
    assert counted == [0]
    assert not any(r.spans for r in marked.collect())


def test_equal_surroundings_are_counted_once(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(repeated_text, "settle", lambda df: (kept := settle(df), "digest" in df.columns and counted.append(kept.count()))[0])
    docs = spark.createDataFrame([(i, "again and " * 300) for i in range(3)], "doc_id long, text string")
    marked = repeated_text.with_repeated_spans(docs, 400, 20)
    assert [[(s.start, s.stop) for s in r.spans] for r in marked.collect()] == [[(0, 3000)]] * 3
    assert len(counted) == 1 and counted[0] < 100  # of 7,803 strings


def test_one_place_stands_for_equal_surroundings(spark):
    """A text that repeats a few words has an anchor in each repetition, all with equal surroundings."""
    rng = np.random.default_rng(6)
    single = prose(rng, 200)
    rows = [(i, "again and " * 300 + f"{i:02}") for i in range(30)] + [(50, single), (50, single)]  # one row came twice
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    places = repeated_text.find_anchors(docs.withColumnRenamed("doc_id", "doc"), 400).where("anchor is not null and doc < 50")
    assert places.count() < 200  # of some 8,000
    marked = repeated_text.with_repeated_spans(docs, 400)
    assert {(r.doc_id, *((s.start, s.stop) for s in r.spans)) for r in marked.collect()} == {
        *((i, (0, 3001)) for i in range(30)), (50,)}  # the first digit repeats too


def test_finding_anchors_takes_little_memory():
    rng = np.random.default_rng(7)
    batch = pa.RecordBatch.from_pydict({"doc": list(range(400)), "text": [prose(rng, 1200) for _ in range(400)]})
    docs = SimpleNamespace(mapInArrow=lambda find, schema: find([batch]))
    tracemalloc.start()
    assert sum(part.num_rows for part in repeated_text.find_anchors(docs, 400)) > 400
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * batch.nbytes


def test_archives_return_every_page(spark, tmp_path):
    # made-up pages: copies, an empty and a missing payload, an address with spaces
    rows = [(1, "http://a.example/ x", "<p>ä</p>" * 50), (2, None, "<p>ä</p>" * 50), (3, "u", ""), (4, "u", None), (5, "u", "other"),
            (-6, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = f"file://{tmp_path}/archives"
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("revisit", -6), -6: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), warc.payload_digest(data))
    assert got[1].html == rows[0][2]


def test_archives_keep_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "same"), (2, "same"), (2, "own"), (None, "same"), (None, "other")]  # made-up pages
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    for name, wanted in (("some", Counter([(1, "same", None), (2, None, 1), (2, "own", None), (None, "same", None), (None, "other", None)])),
                         ("none", Counter())):
        folder = f"file://{tmp_path}/{name}"
        archives = warc.write_archives(pages if wanted else pages.limit(0), folder)
        assert Counter((r.page_id, r.html, r.refers_to) for r in warc.read_archives(archives, folder).collect()) == wanted


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    warc.write_archive(out, [warc.page_record(i, "u", b"x" * i, None) for i in range(5)])
    assert [warc.page_row(r)["payload_bytes"] for r in warc.read_archive(io.BytesIO(out.getvalue()))] == [0, 1, 2, 3, 4]
    for broken in (out.getvalue()[:-9], b"\0" * 20, out.getvalue()[8:]):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_archive(io.BytesIO(broken)))


def test_rates_move_domains_to_their_targets(spark):
    rows = [(i, 100, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)] + [(400, 0, [0.5, 0.5])]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    rated = mixing.fit_rates(members, np.array([0.5, 0.5])).collect()
    tokens = sum(r.rate * r.n_tokens * np.array(r.posterior) for r in rated)
    assert min(r.rate for r in rated) >= 0
    assert tokens / 40_000 == pytest.approx([0.5, 0.5], abs=0.02)


def test_rare_domains_reach_their_targets(spark, caplog):
    rows = [(i, 100, [0.0, 1.0, 0.0] if i % 200 == 0 else [1.0, 0.0, 0.0]) for i in range(2000)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    share = lambda rated: sum(r.rate * r.n_tokens * np.array(r.posterior) for r in rated.collect()) / 200_000
    assert share(mixing.fit_rates(members, np.array([0.94, 0.06, 0.0]))) == pytest.approx([0.94, 0.06, 0], abs=2e-4)
    assert not caplog.records
    assert share(mixing.fit_rates(members, np.array([0.9, 0.06, 0.04]), iterations=8)) == pytest.approx([0.9, 0.06, 0], abs=2e-3)
    assert "not their targets" in caplog.text


def test_mixing_takes_odd_and_empty_tables(docs, empty):
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'good', 'poor') domain")
    rated = mixing.mixing_rates(docs, labelled)
    assert rated.count() == docs.count()
    assert mixing.resample(docs, rated).columns == docs.columns
    assert mixing.mixing_rates(empty, labelled.limit(0)).count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file, length=512).collect()
    wanted = {}
    for i, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = ids[start:start + 512]
            wanted[i, piece] = start, len(part), zlib.crc32(part.tobytes()), part.tobytes()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in rows} == wanted
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 512
    assert packing.pack_documents(empty, file).count() == 0


def test_packed_checksums_are_those_of_the_ids(spark, docs, tmp_path):
    twice = docs.union(docs)
    twice.write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.sequence_packing_job(spark, str(tmp_path)).select("doc_id", "piece", "length", "ids_crc32").collect()
    packed = packing.pack_documents(twice, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, r.piece, len(r.ids) // 4, zlib.crc32(r.ids)) for r in packed)


def test_plan_wastes_almost_nothing_on_many_documents():
    lengths = np.clip(np.random.default_rng(1).lognormal(6.5, 1.1, 100_000).astype(int), 1, 4096)
    counts = dict(enumerate(np.bincount(lengths).tolist()))
    plan = packing.plan_sequences({x: n for x, n in counts.items() if n}, 4096)
    placed = Counter()
    for group, n in plan:
        assert sum(group) <= 4096
        for x in group:
            placed[x] += n
    assert placed == Counter({x: n for x, n in counts.items() if n})
    assert sum(n for _, n in plan) <= 1.001 * lengths.sum() / 4096 + 1


def test_neighbours_match_all_pairs_on_small_tables(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20)
    valid = {i: np.array(v) for i, v in rows[:330]}
    for q in range(0, 330, 20):
        best = sorted((-float((valid[q] * v).sum()), i) for i, v in valid.items() if i != q)[:20]
        mine = [(r.vec_id, r.score) for r in got.where(f"query_id = {q}").orderBy("rank").collect()] if q in (0, 40, 320) else None
        if mine:
            assert [i for i, _ in mine] == [i for _, i in best]
            assert [s for _, s in mine] == pytest.approx([-s for s, _ in best])
    assert got.where("query_id >= 400").count() == 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_text_probabilities_match_a_plain_backoff_model(spark, docs, texts, empty, order):
    """Copied texts and one of 9,000 words make long n-grams known; a row without an id is scored too."""
    rows = texts | {None: "again and again"}
    learn = {i for i in texts if i % 3}
    tokens = {i: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for i, t in rows.items()}
    count = Counter((None, *tokens[i])[at - n + 1:at + 1]
                    for i in learn for at in range(1, len(tokens[i]) + 1) for n in range(1, min(order, at + 1) + 1))
    one = {g[0]: n for g, n in count.items() if len(g) == 1}
    total = sum(one.values())

    def chance(history: tuple, word: str | None) -> float:
        if not history:
            return (max(one.get(word, 0) - 0.5, 0) + 0.25) / total
        return (count[*history, word] + 20 * chance(history[1:], word)) / (count[history] + 20)

    table = docs.select("doc_id", "text").union(spark.createDataFrame([(None, rows[None])], "doc_id long, text string"))
    scored = language_model.score_texts(table, table["doc_id"] % 3 != 0, order).collect()
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r.doc_id]
        read = (None, *own)
        score = sum(np.log10(chance(read[max(0, at - order + 1):at], read[at])) for at in range(1, len(read)))
        base = sum(np.log10((one.get(w, 0) + 0.5) / (total + 0.5 * (len(one) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in one for w in own), total)
        assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(score))
    assert language_model.score_texts(empty, empty["doc_id"] > 0).count() == 0


def test_texts_of_unseen_words_are_the_least_likely(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng, 100)) for i in range(200)] + [(200, " ".join(f"unseen{i}" for i in range(100)))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(table, table["doc_id"] < 150).collect()}
    assert score[200] < min(score[i] for i in range(200))


def test_quality_model_separates_held_out_texts(spark):
    rng = np.random.default_rng(9)
    rows = [(i, prose(rng, 80) if i % 4 else " ".join(f"{w}@@!!" for w in prose(rng, 80).upper().split()), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, quality int")
    known = table.where("doc_id < 300")
    scored = quality_model.score_quality(table.drop("quality"), known.select("doc_id", "quality"), known)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert len(score) == 402 and all(0 <= s <= 1 for s in score.values())
    held_out = [((score[i] >= 0.3) == bool(q)) for i, _, q in rows[300:]]
    assert np.mean(held_out) > 0.95


def test_digest_of_kept_bytes():
    spans = [{"start": 1, "stop": 3}, {"start": 4, "stop": 5}]
    assert repeated_text.without_spans("abcdef", spans) == b"adf"
    assert hashlib.sha256(repeated_text.without_spans(None, [])).hexdigest().startswith("e3b0c442")


def test_near_copies_broadcast_no_table(docs, monkeypatch):
    plans = []

    def note(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return settle(df)

    monkeypatch.setattr(ngram_join, "settle", note)
    monkeypatch.setattr(components, "settle", note)
    note(ngram_join.keep_one_per_group(docs))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
