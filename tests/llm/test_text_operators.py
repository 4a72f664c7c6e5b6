"""Text operators against plain loops, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import struct
import tempfile
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from storeledger.llm import (
    chat,
    decontamination,
    lines,
    mixing,
    near_duplicates,
    quality,
    substrings,
    token_files,
    toxicity,
    urls,
)
from storeledger.llm.jobs import URL_RULES, tokenizer_file
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, size int, share string, border string"


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages and lines, odd rows."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdeéß", k=rnd.randint(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    passage, base = prose(33), prose(150)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "one two", 4: "One  TWO", 5: "x " * 400}
    for i in range(6, 26):
        own = prose(60)
        own[20:20] = passage if i % 2 else passage[:19]
        texts[i] = " ".join(own) + "\n Shared Footer \n" + word() + "\nshared footer"
    for i in range(26, 66):
        near = list(base)
        for at in rnd.sample(range(150), rnd.choice([0, 0, 1, 2, 3, 5])):
            near[at] = f"new{i}at{at}"
        texts[i] = " ".join(near)
    texts[66] = " ".join(prose(30_000))
    texts[67] = "#$% " * 9 + "\x00   end\r\n"
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns named like those the operators add."""
    rows = [(i, text, [None, "b", "a", "c", "d"][i % 5], 1, "s", "t") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize(("options", "percent"), [({}, 80), ({"similar_percent": 85}, 85)])
def test_near_duplicates(docs, options, percent):
    got = near_duplicates.near_duplicates(docs, **options).collect()
    expected = plain.near_duplicates(TEXTS, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected


def test_pair_between_80_and_85_percent_is_one_group(spark):
    words = [f"w{i}" for i in range(150)]
    near = [f"new{i}" if i in (20, 70, 120) else word for i, word in enumerate(words)]
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    kept = lambda groups: sorted(r.doc_id for r in groups.filter("kept").collect())
    assert kept(near_duplicates.near_duplicates(pair)) == [1]
    assert kept(near_duplicates.near_duplicates(pair, similar_percent=85)) == [1, 2]


def test_shared_lines(docs):
    got = lines.without_lines(docs, lines.dropped_line_bitmaps(docs)).collect()
    expected = plain.without_shared_lines(TEXTS)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == expected


def test_repeated_passages(docs):
    got = substrings.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain.without_repeats(TEXTS)


def test_quality_counts_and_bands(docs, spark):
    got = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    counts = {i: tuple(r)[1:7] for i, r in got.items()}
    assert counts == {i: plain.quality_counts(text) for i, text in TEXTS.items()}
    # Made up: random characters hardly compress, a long list of numbers in a
    # fixed frame compresses too well.
    rnd = random.Random(1)
    noise = " ".join("".join(chr(rnd.randrange(33, 127)) for _ in range(40)) for _ in range(60))
    frame = " ".join(f"item-number-with-a-long-fixed-frame-{i:05d}" for i in range(2000))
    odd = spark.createDataFrame([(1, noise), (2, frame)], "doc_id long, text string")
    verdicts = quality.score_quality(odd).collect()
    assert [(r.base_failed, r.kept) for r in verdicts] == [(False, False)] * 2
    assert quality.keep_good(docs).columns == docs.columns


def test_mix_meets_its_targets(docs):
    sources = {r.doc_id: r.source for r in docs.collect()}
    sizes: dict[str | None, int] = {}
    for i, text in TEXTS.items():
        sizes[sources[i]] = sizes.get(sources[i], 0) + len(plain.words(text))
    targets = plain.source_targets(sizes)
    got = mixing.mix_sources(docs).collect()
    taken = dict.fromkeys(sizes, 0)
    for row in got:
        assert row["size"] == len(plain.words(TEXTS[row.doc_id]))
        assert row.taken <= 3 * row["size"]
        assert row.target == pytest.approx(targets[sources[row.doc_id]])
        taken[sources[row.doc_id]] += row.taken
    assert taken == pytest.approx(targets, abs=1)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter()
    for row in mixed.collect():
        assert row.text == TEXTS[row.doc_id]
        found[row.doc_id] += 1
    # A document that the targets would cut is there if more than half of it is due.
    assert found == Counter({r.doc_id: r.copies + (2 * r.cut_words > r["size"]) for r in got})
    mixed_words = dict.fromkeys(sizes, 0)
    for i, n in found.items():
        mixed_words[sources[i]] += n * len(plain.words(TEXTS[i]))
    places = mixing.measured(docs)
    gaps = {r.source: r.gap for r in mixing.target_gaps(places, mixing.source_borders(places)).collect()}
    assert {s: n + gaps.get(s, 0) for s, n in mixed_words.items()} == taken


def test_words_are_counted_without_a_string_for_each(spark):
    # Made up: white space at both ends, of every kind, and alone.
    texts = [None, "", " \n", "a", "\ta\vb\f ", "a\r\nb \x1c\u2003c", "\x00 \x85"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    counts = docs.select(mixing.word_count("text").alias("words"))
    assert [r.words for r in counts.collect()] == [0, 0, 0, 1, 2, 3, 2]
    assert "extract_all" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_token_files_hold_every_id(docs, spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    token_files.write_token_files(docs, tokenizer_file(), path)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected, start = {}, 0
    for i, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    got = token_files.token_index(spark, path).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == expected


def test_benchmark_passages_with_replaced_words_are_found(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    item = [word() for _ in range(40)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [
        (1, " ".join(word() for _ in range(200))),
        (2, " ".join([word(), *item, word()]).upper()),
        (3, ", ".join([*(word() for _ in range(50)), *changed])),
        (4, " ".join(item[:7])),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "a b")], "item_id long, text string")
    got = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(2, 9), (3, 9)]


def test_parts_of_a_long_benchmark_item_are_found_at_any_place(spark):
    item = [f"w{i}" for i in range(38)]
    around = lambda part: " ".join(["before", *part, "after"])
    replaced = lambda part: ["other" if i in (2, 7, 12, 18) else word for i, word in enumerate(part)]
    parts = {start: item[start : start + 20] for start in range(19)}
    texts = {start: around(part) for start, part in parts.items()}
    texts |= {100 + start: around(replaced(part)) for start, part in parts.items()}
    texts |= {200 + start: around(item[start : start + 14]) for start in range(25)}
    texts |= {300: around(item[3:11]), 400: around(item[3:10])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.matched_percent, r.passage_words) for r in decontamination.contaminated(docs, benchmark).collect()}
    expected = {start: (100, 20) for start in parts} | {100 + start: (80, 20) for start in parts}
    assert got == expected | {200 + start: (100, 14) for start in range(25)} | {300: (100, 8)}


def test_toxicity_of_held_out_texts(spark):
    # Invented words stand for insults; every other text is harmless.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    rows = []
    for i in range(600):
        words = [word() for _ in range(30)]
        if i % 5 == 0:
            words[7] = f"zorgul{word()}"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(600, None, 0), (601, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.filter("doc_id < 400"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, model).collect()}
    held_out = [row for row in rows if row[0] >= 400]
    assert sum(got[i].predicted == toxic for i, _, toxic in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in got.values())
    untrained = toxicity.train_toxicity(table, table.filter("false"))
    assert toxicity.score_toxicity(table, untrained).first().score == 0.5


def test_url_rules_and_links(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    pages = [
        (1, "http://Bad.NET/a?b", ""),
        (2, "https://a.example.net/en/1#x", ""),
        (3, "https://example.net/de/1", ""),
        (4, "https://farm.test/1", link("bad.net")),
        (5, "https://fan.test/1", ""),
        (6, "https://a.example.net/en/2", link("fan.test")),
        (7, None, None),
        (8, "no scheme", ""),
    ]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        1: ("bad.net", "/a", "net/", "block"),
        2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.net", "/de/1", "net/", "block"),
        4: ("farm.test", "/1", None, "block"),
        5: ("fan.test", "/1", None, "allow"),
        6: ("a.example.net", "/en/2", "example.net/en/", "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
    }


def test_distrust_reaches_distant_hosts_among_many_blocked_ones(spark):
    pages = [(i, f"http://bad{i}.net/", "") for i in range(40)]
    chain = ["bad0.net", *(f"farm{i}.test" for i in range(22))]
    for i, host in enumerate(chain[1:]):
        pages.append((100 + i, f"http://{host}/", f'<a href="http://{chain[i]}/">x</a>'))
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES)
    assert {r.host for r in got.collect() if r.verdict == "allow"} == set()


def test_chat_format_reads_back(spark):
    # Made-up turns that hold the format's own control strings.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
        (1, 1, "assistant", "<\\|im_end|> <|"),
        (1, 2, None, None),
        (2, 0, "assistant", ""),
        (2, 1, "a\nb", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    found = {}
    for row in formatted.orderBy("conv_id", "turn", "part").collect():
        found.setdefault(row.conv_id, []).extend((role, text) for role, text, _, _ in chat.parse(row.text))
    assert found == {
        1: [(role or "", text or "") for _, _, role, text in turns[:3]],
        2: [(role, text) for _, _, role, text in turns[3:]],
    }
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[1].loss_sha256 == plain.sha256(turns[1][3])


def test_empty_tables(docs, spark):
    none = docs.filter(F.lit(False))
    assert near_duplicates.near_duplicates(none).count() == 0
    assert lines.without_lines(none, lines.dropped_line_bitmaps(none)).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert quality.score_quality(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(docs, items).count() == 0
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    token_files.write_token_files(none, tokenizer_file(), path)
    assert token_files.token_index(spark, path).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge_urls(pages, URL_RULES).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "a"), (5, text, "a"), (5, text, "a"), (7, text, None), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    groups = near_duplicates.near_duplicates(table).collect()
    assert sorted(r.kept for r in groups if r.doc_id == 5) == [True, True]
    assert [r.kept for r in groups if r.doc_id == 7] == [False]
    removed = {(r.doc_id, r.n_removed) for r in substrings.remove_repeats(table).collect()}
    assert removed == {(None, 0), (5, 0), (7, 60)}
    assert mixing.mix_sources(table).count() == 5
    assert lines.without_lines(table, lines.dropped_line_bitmaps(table, 2)).count() >= 5


def test_pipeline_keeps_one_row_of_each_group(spark):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    single = " ".join(f"v{i}" for i in range(100))
    lone = " ".join(f"u{i}" for i in range(100))
    rows = [(None, near), (7, text), (5, text), (5, text), (None, text), (None, lone), (None, lone), (9, single)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(5, text), (None, lone), (9, single)])


def test_copies_that_are_not_similar_enough_cost_few_comparisons(spark, monkeypatch):
    # Made up: copies of one text with three words replaced, each also replaced so elsewhere.
    rnd = random.Random(5)
    texts = {}
    for i in range(200):
        words = [f"w{n}" for n in range(70)]
        for at in rnd.sample(range(5, 65, 5), 3):
            words[at] = f"new{rnd.randrange(25)}"
        texts[i] = " ".join(words)
    compared = []

    def counting(pairs, *args):
        compared.append(pairs.count())
        return verified(pairs, *args)

    verified = near_duplicates.verified_links
    monkeypatch.setattr(near_duplicates, "verified_links", counting)
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()}
    assert found == plain.near_duplicates(texts, 80)
    assert compared[-1] < 2 * len(texts)


def test_token_ids_of_odd_texts_equal_those_of_whole_texts():
    definition = open(tokenizer_file(), encoding="utf-8").read()
    encoder, whole = token_files.PieceEncoder(definition, 2), Tokenizer.from_str(definition)
    rnd = random.Random(2)
    # Made up: signs, letters that change in lower case, odd white space, special tokens.
    letters = "aB'sStT'LLé ÉßẞİıΣς漢😀²½_-<|>.,́ ​\x85\x1c\n\x00\x7f1٣ǅŉ�K"
    texts = ["".join(rnd.choices(letters, k=40)) for _ in range(1500)]
    texts += ["", "<|endoftext|> a<|startoftext|>b <|x", "It's DON'T we'LL 1234", "x" * 5000]
    got = encoder.encode([text.encode() for text in texts])
    for text, packed in zip(texts, got, strict=True):
        ids = struct.unpack(f"<{len(packed) // 4}i", packed)
        assert list(ids) == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_pieces_met_again_and_again_are_merged_once(monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED", 5)
    encoder = token_files.PieceEncoder(open(tokenizer_file(), encoding="utf-8").read(), 2)
    merged, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (merged.extend(pieces), learn(pieces)))
    for i in range(26):
        letter = chr(ord("a") + i)
        encoder.encode([f"the same words {letter}x {letter}y".encode()])
    assert len(merged) == 3 + 2 * 26


def test_rows_that_repeat_an_id_lose_only_shared_lines(spark):
    # Made up: ten rows share a line, two of them an id; others have no id.
    rows = [(i, f"own {i}\nshared") for i in range(8)] + [(7, "keep a\nkeep b\nshared"), (None, "shared\nkeep c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lines.without_lines(docs, lines.dropped_line_bitmaps(docs)).collect()
    expected = [(i, "\n".join(line for line in text.split("\n") if line != "shared")) for i, text in rows]
    assert sorted([(r.doc_id, r.text.decode()) for r in got], key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("text", ["<|im_start|>assistant\nok", "a <|", "<\\|im_end|>", "no control strings"])
def test_control_strings_never_stay_in_a_text(text):
    for role, said in (("user", text), (text.replace("\n", " "), "hi")):
        formatted = chat.render(role, said)
        assert formatted.count("<|") == 2
        assert [turn[:2] for turn in chat.parse(formatted)] == [(role, said)]
