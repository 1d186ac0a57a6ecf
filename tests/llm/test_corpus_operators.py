"""Every corpus operator against a plain version of the same definition.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgerank.llm import (
    exact_dedup,
    license_scan,
    ngram_join,
    quality,
    retrieval_packing,
    sampled_shards,
    source_mix,
    surrogates,
    token_planes,
    toxicity,
)
from lodgerank.llm.tokens import TextEncoder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, kept string"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("ba de fi lo mu ra so ti ve zu".split()) + rng.choice("bel dor fin gam kil".split()) for _ in range(n))


def odd_texts() -> list[tuple]:
    """Documents with null, empty, repeated, very long and non-English texts, a
    null doc_id, and near copies of one another."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts = base + [None, "", " \n\t", "one", "one two three", "word " * 30_000, "x" * 50_000, prose(rng, 9_000)]
    texts += ["Ünïcode É J̌ ΑΣ ς. 日本語 テキスト <|endoftext|> a\x1cb 12.5 don't", base[0], base[0] + " ", base[1].upper()]
    texts += [t.replace("bel", "dor", 1) + " end" for t in base[:20]]
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)] + [(None, base[2]), (None, prose(rng, 40)), (4, base[1])]
    return [(i, t, "en", rng.choice(["a", "a", "a", "b", None]), None, "s", "k") for i, t in rows]


@pytest.fixture(scope="module")
def odd(spark):
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, odd):
    return spark.createDataFrame(odd, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [1]


def test_word_by_word_ids_equal_whole_text_ids(odd, tokenizer):
    texts = [r[1] or "" for r in odd]
    ids, starts = TextEncoder(tokenizer).texts(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == ids_of(tokenizer, text)


@pytest.mark.parametrize("unit_bits", [1, 8])
@pytest.mark.parametrize("count", [1, 7, 65_536, 70_001])
def test_planes_round_trip(unit_bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    ends, planes = token_planes.pack_ids(ids, unit_bits)
    assert (token_planes.unpack_ids(count, ends, planes, unit_bits) == ids).all()


def test_written_tokens_read_back_in_order(spark, docs, odd, none, tokenizer, tmp_path):
    token_planes.write_tokens(docs, str(tmp_path / "t"), tokenizer)
    rows = sorted(token_planes.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in odd), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    want = Counter((r[0], tuple(ids_of(tokenizer, r[1]))) for r in odd)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    token_planes.write_tokens(none, str(tmp_path / "none"), tokenizer)
    assert token_planes.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_each_id_once_without_padding(docs, odd, none, tokenizer):
    pieces = retrieval_packing.pack_related(docs, tokenizer, length=256).collect()
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    got = Counter(i for p in pieces for i in np.frombuffer(p.ids, "<u4").tolist())
    assert got == Counter(i for r in odd for i in ids_of(tokenizer, r[1]))
    single = {r[0]: r[1] for r in odd if r[0] not in (None, 4)}
    for doc_id, text in single.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in np.frombuffer(p.ids, "<u4").tolist()] == ids_of(tokenizer, text)
    assert retrieval_packing.pack_related(none, tokenizer).count() == 0


def test_packing_joins_related_documents():
    ids = [np.array(x, np.uint32) for x in ([2, 3, 4, 5], [20, 21, 22, 23], [2, 3, 4, 9], [20, 21, 22, 29])]
    found = retrieval_packing.sequences_of(iter([list(enumerate(ids))]), 8, np.ones(64), 4.0)
    together = defaultdict(set)
    for doc_id, _, _, _, sequence, _ in found:
        together[sequence].add(doc_id)
    assert sorted(map(sorted, together.values())) == [[0, 2], [1, 3]]


def test_shards_are_even_and_gapless(docs, odd, none):
    rows = sampled_shards.assign_shards(docs, 4).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r[0], len((r[1] or "").encode()) + 1) for r in odd)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sampled_shards.assign_shards(none, 4).count() == 0


def test_shards_split_a_huge_group(spark):
    rows = [(i, "the same text") for i in range(3000)] + [(5000 + i, f"text number {i}") for i in range(3000)]
    sizes = sampled_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    sums = [r[0] for r in sizes.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sums) == 8 and max(sums) < 1.03 * min(sums)


def components(rows: list[tuple], n: int, percent: int) -> dict:
    sets, parent = {}, {}
    for doc_id, text in rows:
        words = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similar_texts_match_all_pairs(spark, odd, n, percent):
    rng = random.Random(n)
    rows = [r[:2] for r in odd if r[0] not in (None, 4)]
    for group in range(6):  # near copies that drift, so links form chains
        words = prose(rng, 60).split()
        for k in range(12):
            words[rng.randrange(60)] = f"new{group}{k}"
            rows.append((10_000 + 100 * group + k, " ".join(words)))
    got = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), n=n, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == components(rows, n, percent)


@pytest.mark.parametrize("block", [1000, 5])
def test_every_link_is_counted(spark, odd, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rng, rows = random.Random(8), [r[:2] for r in odd]
    for group in range(3):  # near copies of one text that mostly link with each other
        words = prose(rng, 80).split()
        for k in range(30):
            rows.append((10_000 + 100 * group + k, " ".join(words[: 79 - k // 3] + [f"new{k}"] * (k // 3 + 1))))
    sets = []
    for _, text in rows:
        words = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.similar_texts(frame, n=4, percent=85, count_links=True).collect()
    assert Counter((r.doc_id, r.n_shingles, r.n_links) for r in got) == Counter(
        (doc_id, len(s), k) for (doc_id, _), s, k in zip(rows, sets, links)
    )
    assert max(links) > 10


def test_similar_texts_take_odd_rows(docs, odd, none):
    assert ngram_join.similar_texts(docs).count() == len(odd)
    assert ngram_join.similar_texts(none).count() == 0
    kept = ngram_join.without_near_copies(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(odd)


def test_near_copies_without_an_id_go_too(spark):
    text = prose(random.Random(2), 60)
    rows = [(None, text + " a"), (7, text), (None, text + " b"), (None, "another text"), (9, None), (None, None)]
    kept = ngram_join.without_near_copies(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[1], *rows[3:]}
    nobody = ngram_join.without_near_copies(spark.createDataFrame([rows[0], rows[2]], "doc_id int, text string"))
    assert nobody.count() == 1


def test_texts_of_one_pattern_are_not_paired(spark):
    phrase, other = prose(random.Random(4), 11), prose(random.Random(6), 40)
    rows = [(i, f"{phrase} end{i}") for i in range(1500)] + [(5000 + i, f"{phrase} {other} end{i}") for i in range(3)]
    got = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: min(i, 5000) for i, _ in rows}


def test_exact_duplicates_match_plain_grouping(docs, odd, none):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    want = Counter()
    for plain, rows in groups.items():
        best = min(rows)
        digest = hashlib.sha256(plain.encode()).hexdigest()
        want.update((None if r[1] else r[2], None if best[1] else best[2], len(rows), digest) for r in rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(re.sub(SPACE, "", r.text or "") for r in left.collect()) == Counter(groups.keys())
    kept = Counter((r.doc_id, r.text) for r in left.collect())
    blank = [r for r in odd if not re.sub(SPACE, "", r[1] or "")]
    assert len(blank) == 3 and kept[max(blank, key=lambda r: len(r[1] or ""))[:2]] == 1
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.without_exact_duplicates(none).count() == 0


def test_dropping_copies_leaves_texts_where_they_are_read(spark, monkeypatch):
    rows = [(i, f"made-up text {i // 2}" + " " * (i % 2)) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, -1)  # as for tables of any size
    try:
        left = exact_dedup.without_exact_duplicates(frame)
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in left.collect()} == set(range(1, 60, 2))
        monkeypatch.setattr(exact_dedup, "FEW_COPIES", 0)
        twice = exact_dedup.without_exact_duplicates(frame.union(frame))
        assert sorted(r.doc_id for r in twice.collect()) == list(range(1, 60, 2))
    finally:
        spark.conf.set(size, before)


def test_merge_runs_follow_the_row_count(docs):
    assert [exact_dedup.rounds_for(n) for n in (0, 64 << 20, (64 << 20) + 1, 50_000_000_000)] == [2, 2, 3, 6]
    results = [Counter(exact_dedup.exact_duplicates(docs, rounds).collect()) for rounds in (2, 3)]
    assert results[0] == results[1]


def plain_targets(sizes: dict, weights: tuple, most: float) -> dict:
    """Targets by sharing the excess again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        rest = total - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s] + 1e-9}
        if not over:
            return full | share
        full |= over


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(0, 80)), rng.choice(["a"] * 30 + ["b", "c", "d", None])) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.plan_mix(frame, shards=4).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want, taken, shards = plain_targets(sizes, (5, 2, 1), 3), Counter(), Counter()
    for r in got:
        source = r.document.source
        assert r["size"] == len(r.document.text.split()) and r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
        assert len({d["pass"] for d in r.draws}) == len(r.draws) <= 3
        for d in r.draws:
            taken[source] += r["size"]
            shards[d.shard] += r["size"]
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)  # half of the longest document
    assert len(shards) == 4 and max(shards.values()) < 1.1 * min(shards.values())
    again = source_mix.plan_mix(frame.repartition(5), shards=4).collect()
    assert {r.document.doc_id: r.draws for r in again} == {r.document.doc_id: r.draws for r in got}


def test_mixed_documents_are_whole_and_keep_all_columns(docs, odd, none):
    clashing = docs.withColumns({c: F.lit("own") for c in ("shard", "target", "draws", "stretch", "source_size", "document")})
    planned = source_mix.plan_mix(clashing).select("document.doc_id", "document.text", F.size("draws").alias("n")).collect()
    mixed = source_mix.mixed_documents(clashing).select("document.*")
    assert mixed.columns == clashing.columns
    rows = mixed.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter({(r.doc_id, r.text): r.n for r in planned if r.n})
    assert all(r.shard == r.target == r.document == "own" and r["size"] == "s" for r in rows)
    assert source_mix.mixed_documents(none).count() == 0


def labelled(spark, field: str):
    """Prose in which label 1 carries some insults, or label 0 some symbols."""
    rng, rows = random.Random(7), []
    for i in range(900):
        words, y = prose(rng, rng.randint(20, 60)).split(), i % 3 == 0
        for _ in range(4):
            if field == "toxic" and y:
                words[rng.randrange(len(words))] = rng.choice(["blockhead", "blockheads", "nitwit", "nitwits"])
            if field == "quality" and not y:
                words[rng.randrange(len(words))] += "$$$"
        rows.append((i, " ".join(words), int(y)))
    return spark.createDataFrame(rows, f"doc_id long, text string, {field} int")


def test_toxicity_generalises_to_held_out_texts_and_misspellings(spark, docs, odd, none):
    rows = labelled(spark, "toxic")
    labels = rows.select("doc_id", "toxic").union(spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(rows.drop("toxic"), labels, allowed=F.col("doc_id") % 5 != 0)
    held = scored.join(rows, "doc_id").where("doc_id % 5 = 0").collect()
    assert np.mean([r.predicted == r.toxic for r in held]) > 0.95
    clean = prose(random.Random(1), 40)
    unseen = [(10_001, clean), (10_002, clean + " blokhead nitwitz blockhed")]
    both = rows.drop("toxic").union(spark.createDataFrame(unseen, "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(both, labels).where("doc_id > 10000").collect()}
    plain, misspelt = scores[10_001], scores[10_002]
    assert misspelt > plain
    assert toxicity.score_toxicity(docs, labels).count() == len(odd)
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(none, labels).count() == 0


def plain_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) for k in range(5) if windows[tuple(words[i : i + 5])] > 1}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_counts_and_verdicts(spark, odd, none):
    rows = labelled(spark, "quality")
    lines = [(-1, "a b c d e f\na b c d e f\n \n \nx # $ y"), (-2, None), (-3, "a b c d e a b c d e " + prose(random.Random(2), 60))]
    texts = rows.drop("quality").union(spark.createDataFrame(lines + [r[:2] for r in odd if r[0]], "doc_id long, text string"))
    got = quality.judge_quality(texts, rows).collect()
    text_of = defaultdict(list)
    for r in texts.collect():
        text_of[r.doc_id].append(plain_counts(r.text or ""))
    for r in got:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts in text_of[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(none, rows).count() == 0
    good = {r.doc_id: r.quality for r in rows.collect()}
    sure = [r for r in quality.judge_quality(rows.drop("quality"), rows).collect() if not r.base_failed]
    assert np.mean([r.kept == bool(good[r.doc_id]) for r in sure]) > 0.95


def test_surrogates_keep_format_and_stay_distinct(spark, docs, odd, none):
    # Invented contact data.
    card = "4539 1488 0343 6467"
    texts = [
        f"Mail ann.lee@mail.example.com or Ann.Lee@mail.example.com, call +1 (275) 555-5927, card {card}.",
        "Mrs Anna Larsen met Herr Larsen; г-н Иван Петров rang. Host 10.20.3.4 and token = \"04dbebab91ab85687d33\".",
        "Call +1 (275) 555-5927 again. Version 2.0 of 2024, 12 apples.",
        "Nothing private here.",
    ] + [f"host {a}.{b}.1.1" for a in range(1, 10) for b in range(1, 10)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame, "key").collect()}
    assert got[3].text == texts[3] and got[3].n_entities == 0
    assert got[0].n_entities == 4 and got[1].n_entities == 7 and got[2].n_entities == 1
    for r in got.values():
        for a, b, _ in surrogates.find_entities(texts[r.doc_id]):
            assert texts[r.doc_id][a:b] not in r.text
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0].text)[0]
    assert phone in got[2].text
    new_card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[0].text)[0]
    assert surrogates._luhn(new_card.replace(" ", "")) == surrogates._luhn(card.replace(" ", "")) == 0
    woman, man, russian = re.search(r"Mrs \w+na (\w+) met Herr (\w+); г-н [а-яА-Я]+н ([а-яА-Я]+)енко rang", got[1].text).groups()
    assert woman == man
    hosts = [got[i].text for i in range(4, len(texts))]
    assert len(set(hosts)) == len(hosts) and not set(hosts) & set(texts)
    plain = surrogates.replace_personal_data(docs, "key").collect()
    assert Counter((r.doc_id, r.text) for r in plain) == Counter((r[0], r[1]) for r in odd)
    assert surrogates.replace_personal_data(none, "key").count() == 0


def test_surrogates_cover_national_phones_and_every_mention_of_a_name(spark):
    # Invented contact data.
    phones = ["(275) 555-5927", "275-555-5927", "030 5555 5927", "06 12 34 56 78", "8 (495) 555-45-67", "+33 6 12 34 56 78"]
    texts = [f"Ring {p}, please." for p in phones] + [
        "Larsen rang. Mr John Ronald Larsen met Mrs Eva Larsen; then Larsen and John left in Larsen's car.",
        "On 01.12.2024 10:30 or 2024-01-15 we had 1 000 000 000 of 0.123456789.",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    for i, phone in enumerate(phones):
        assert phone not in got[i] and re.sub(r"\d", "9", got[i]) == re.sub(r"\d", "9", texts[i])
    names = re.fullmatch(
        r"(\w+) rang. Mr (\w+) (\w+) (\w+) met Mrs (\w+) (\w+); then (\w+) and (\w+) left in (\w+)'s car.", got[6]
    ).groups()
    assert len({names[k] for k in (0, 3, 5, 6, 8)}) == 1 and names[1] == names[7] and len(set(names)) == 4
    assert not set(names) & {"John", "Ronald", "Eva", "Larsen"}
    assert got[7] == texts[7]


def test_surrogates_cover_introductions_and_more_numbers(spark):
    # Invented people; the account numbers are the published examples of their format.
    names = [
        ("Dr ", "Larsen", " came."), ("Prof. ", "Meyer", " came."), ("My name is ", "Anna Larsen", "."),
        ("Ich heiße ", "Jonas Meyer", "."), ("Je m'appelle ", "Marie Duval", "."), ("Me llamo ", "Lucía Soto", "."),
        ("Меня зовут ", "Иван Петров", "."),
    ]
    numbers = ["219-09-9999", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "2001:db8:85a3::8a2e:370:7334"]
    clean = "At 10:30:15 std::vector<a::b> ran; part AB12 CDEF 3456 7890 and order 000-12-3456 shipped."
    texts = ["".join(n) for n in names] + [f"It is {n} today." for n in numbers] + [clean]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    for i, (before, name, after) in enumerate(names):
        new = got[i].removeprefix(before).removesuffix(after)
        assert got[i] == before + new + after and len(new.split()) == len(name.split())
        assert not set(new.split()) & set(name.split())
    for i, number in enumerate(numbers, len(names)):
        new = got[i].removeprefix("It is ").removesuffix(" today.")
        assert new != number and re.sub(r"\w", "x", new) == re.sub(r"\w", "x", number)
        assert not number[:2].isalpha() or (new[:2] == number[:2] and surrogates._remainder(new) == 1)
    assert got[len(texts) - 1] == clean


def plain_common(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_alignment_is_in_order_and_close_to_the_longest():
    rng = random.Random(11)
    for _ in range(100):
        form = [rng.randrange(60) for _ in range(40)]
        text = [w if rng.random() > 0.1 else 99 for w in form if rng.random() > 0.05]
        pairs = license_scan.align(text, form)
        assert all(text[x] == form[y] for x, y in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
        assert len(pairs) >= 0.9 * plain_common(text, form)


def test_licenses_are_found_wherever_they_stand(spark, docs, odd, none):
    rng = random.Random(13)
    mit = license_scan.FORMS["MIT"][1]
    texts = {
        1: ("MIT", f"{prose(rng, 4000)}\n{mit.upper()}\n{prose(rng, 10)}"),
        2: ("Apache-2.0", "Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0."),
        3: (None, prose(rng, 50) + " license"),
        4: ("MIT", mit.replace("granted, free", "given for free").replace("Software", "Work", 1)),
        5: ("CC-BY-NC-4.0", "* Licensed under CC BY-NC 4.0. *"),
    }
    frame = spark.createDataFrame([(i, t) for i, (_, t) in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame).collect()}
    assert {i: r.license for i, r in got.items()} == {i: name for i, (name, _) in texts.items()}
    assert got[1].first_word == 4000
    assert {r.license for r in license_scan.scan_licenses(docs).collect()} == {None}
    assert license_scan.scan_licenses(docs).count() == len(odd) and license_scan.scan_licenses(none).count() == 0


def test_licenses_that_differ_in_one_word_are_told_apart(spark):
    notice = (
        "// This program is free software; you can redistribute it and/or modify\n// it under the terms of the GNU{} General\n"
        "// Public License as published by the Free Software Foundation; either\n// version {} of the License, or later."
    )
    texts = [
        ("BSD", "Released under the BSD License"),
        (None, "Released under the Foo License"),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
        (None, "Licensed under CC BY 3.0."),
        ("CC0-1.0", "Licensed under CC0 1.0."),
        ("GPL-2.0", notice.format("", "2")),
        ("GPL-3.0", notice.format("", "3")),
        ("LGPL-2.1", notice.format(" Lesser", "2.1")),
        ("AGPL-3.0", notice.format(" Affero", "3")),
        ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ]
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    for file in sorted(os.listdir(folder)):
        with open(os.path.join(folder, file), encoding="utf-8") as f:
            texts.append((file.removesuffix(".txt"), "Read this first.\n" + f.read()))
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame).collect()}
    assert [got[i].license for i in range(len(texts))] == [name for name, _ in texts]
    assert all(got[i].licenses == [name] for i, (name, _) in enumerate(texts[:10]) if name)
    assert all(got[i].last_word > 800 for i in range(10, len(texts)))
