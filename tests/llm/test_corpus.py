"""Corpus operators against plain versions of the same rules, on small tables made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from subledger.llm import (
    byte_bpe, fingerprints, mixture, near_duplicates, page_text, personal_data, quality_classifier, quality_rules,
    quoted_threads, statistics, training_order,
)

WORDS = [a + b for a in "ka lo mi ne ru sta vo".split() for b in "n r s ta li mo".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


# Missing, empty, blank, tiny, repeated and very long texts, and a repeated row; n_chars clashes with result names.
ODD = [None, "", " \n\t", "one", "a b c", "é漢🙂 ß", "x" * 50_000, "ha " * 3000, "ha " * 3000, prose(1, 20_000)]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD + [prose(i, 30 + i) for i in range(60)]
    near = prose(99, 200)
    texts += [near, near + " end", "Start " + near, near.upper()]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "clash", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, source string, score string, n_chars long").cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(10, 70)], "doc_id long, quality int")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_every_operator_takes_odd_and_empty_tables(documents, labels):
    for run in (
        lambda d: quality_rules.judge_quality(d, labels), lambda d: quality_classifier.score_quality(d, labels),
        lambda d: quality_rules.judge_quality(d, labels.limit(0)), lambda d: quality_classifier.score_quality(d, labels.limit(0)),
        near_duplicates.link_near_duplicates, fingerprints.compare_versions, mixture.mix_sources,
        personal_data.personal_data_spans, byte_bpe.encode_documents,
    ):
        assert run(documents).count() == documents.count()
        assert run(documents.limit(0)).count() == 0
    assert training_order.training_shards(documents.limit(0)).count() == 0


def test_repeated_words_match_a_plain_count():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.choice("ab") for _ in range(rng.randint(1, 40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert statistics.text_statistics(" ".join(words))[0][4] == len(covered)


def test_near_duplicates_match_all_pairs(documents):
    sets, parent = {}, {}
    for r in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[r["doc_id"]] = r["doc_id"]
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[a]] == parent[a] for a in parent):
            break
    got = by_id(near_duplicates.link_near_duplicates(documents))
    assert {k: (v["n_shingles"], v["component_id"]) for k, v in got.items()} == {k: (len(sets[k]), parent[k]) for k in sets}


def test_large_families_lose_no_link(spark, monkeypatch):
    # Blocks of four: chains of small edits whose ends are not alike, and copies of one text.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = []
    for chain in range(3):
        words = prose(200 + chain, 120).split()
        for step in range(25):
            texts.append(" ".join(words))
            words[4 * step:4 * step + 4] = prose(1000 * chain + step, 4).split()
    base = prose(300, 150)
    texts += [f"{base} {prose(400 + i, 3)}" for i in range(40)]
    got = by_id(near_duplicates.link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["component_id"] for i in range(len(texts))] == [25 * (i // 25) if i < 75 else 75 for i in range(len(texts))]


def test_shingles_are_common_alike_in_small_and_very_large_tables(spark):
    rows = [(f"one two three four five {prose(500 + i, 20)}",) for i in range(near_duplicates.COMMON + 1)]
    documents = spark.createDataFrame(rows, "text string")
    few, many = (near_duplicates.common_shingles(documents, total) for total in (1000, 2_000_000_000))
    shared = near_duplicates.shingles(["one two three four five"])[0]
    assert np.array_equal(few, many)
    assert sum(int(word).bit_count() for word in few[few != 0]) == len(shared) == 1


def test_copies_read_by_different_tasks_count_once(spark, monkeypatch):
    found, count = [], near_duplicates.common_shingles
    monkeypatch.setattr(near_duplicates, "common_shingles", lambda *given: found.append(count(*given)) or found[-1])
    copies = near_duplicates.COMMON + 8
    rows = [(i, prose(600 + i // copies, 60)) for i in range(2 * copies)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(2 * copies)
    got = by_id(near_duplicates.link_near_duplicates(documents))
    assert [got[i]["component_id"] for i in range(2 * copies)] == [0] * copies + [copies] * copies
    assert len(found) == 1 and not found[0].any()


def test_finding_near_duplicates_leaves_no_bit_maps_on_disk(spark):
    folder = Path(spark.sparkContext._temp_dir)
    before = set(folder.iterdir())
    texts = [f"{prose(700 + i // 2, 60)} {i}" for i in range(12)]
    got = by_id(near_duplicates.link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["component_id"] for i in range(12)] == [i // 2 * 2 for i in range(12)]
    assert not [f for f in set(folder.iterdir()) - before if f.stat().st_size >= 8 * near_duplicates.FILTER_WORDS]


def test_keeping_one_of_each_shuffles_whole_texts_once(spark, capsys, monkeypatch):
    monkeypatch.setattr(near_duplicates, "link_near_duplicates", lambda d: d.select("doc_id", F.col("doc_id").alias("component_id")))
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "c"), (None, "c"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = near_duplicates.one_of_each(documents)
        kept.explain()
        assert Counter(map(tuple, kept.collect())) == Counter(set(rows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    above, join, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join and "Exchange" not in above


def test_edited_versions_are_nearer_than_neighbours(documents):
    rows = sorted({(r["doc_id"], r["text"] or "") for r in documents.collect()})
    got = by_id(fingerprints.compare_versions(documents))
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (text != edited) or got[i]["near_edited"] == 1.0
    assert np.mean([got[i]["near_edited"] - got[i]["near_next"] for i in range(10, 60)]) > 0.5


def test_encoding_equals_another_encoder_and_decodes(spark):
    bpe = byte_bpe.ByteBPE.from_lines(byte_bpe.read_ranks())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(2)
    for text in [t or "" for t in ODD] + ["".join(rng.choice("ab c'ts\n1é漢") for _ in range(80)) for _ in range(500)]:
        ids = bpe.encode(text)
        assert ids == other.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_personal_data_is_found_and_removed():
    # Made-up contacts and numbers; the card and account numbers are published test values.
    text = "Write to ann@example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, account GB82 WEST 1234 5698 7654 32, host 10.0.0.1"
    spans = personal_data.find_personal_data(text)
    assert [s.kind for s in spans] == ["email", "ip", "card", "phone", "iban"]
    assert personal_data.redact(text, spans) == "Write to <EMAIL> or <PHONE>, card <CARD>, account <IBAN>, host <IP>"
    assert personal_data.find_personal_data("4111 1111 1111 1112 and 300.1.1.1 and a@b") == []


def test_odd_texts_stop_no_job(spark):
    texts = ["0" * 5000 + ".1.1.1", "a" + " " * 1_000_000, "1" * 5000 + ".1.1.1"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.personal_data_spans(documents))
    assert [found[i]["n_ip"] for i in range(3)] == [1, 0, 0]
    assert training_order.training_shards(documents).agg(F.sum("sequences")).first()[0] > 0


def test_account_numbers_end_where_their_country_says():
    # Made-up sentences; the account numbers are published test values.
    for text, clean in {
        "IBAN DE89370400440532013000 BIC COBADEFFXXX": "IBAN <IBAN> BIC COBADEFFXXX",
        "Please pay invoice 1001 to DE89 3704 0044 0532 0130 00 2024": "Please pay invoice 1001 to <IBAN> 2024",
        "REF AB12 GB82 WEST 1234 5698 7654 32 EUR 100": "REF AB12 <IBAN> EUR 100",
        "DE89370400440532013001 BIC COBADEFFXXX": "DE89370400440532013001 BIC COBADEFFXXX",
    }.items():
        assert personal_data.redact(text, personal_data.find_personal_data(text)) == clean


def test_secrets_are_removed_to_their_end():
    # Made-up credentials.
    long, part = "a1B2" * 100, "eyJhbGciOiJIUzI1NiJ9"
    for before in ("order 12, api_key=", "version 3: token=", "Authorization: Bearer "):
        assert personal_data.redact(before + long, personal_data.find_personal_data(before + long)) == before + "<SECRET>"
    for secret in (long, f"{part}.{long}.x-{long}", f"v2.local.{long}", f"{part}==.{part}", f"k{'4' + '1' * 15}{part}"):
        text = f'api_key="{secret}", then token={secret}. End'
        assert personal_data.redact(text, personal_data.find_personal_data(text)) == 'api_key="<SECRET>", then token=<SECRET>. End'


def test_apportionment_and_targets():
    rng = random.Random(3)
    many = [([1000.0] + [0.5] * 1000, 1500), ([1000.0] + [0.9] * 300, 500)]
    for _ in range(200):
        targets = [rng.choice([0, rng.random() * 100]) for _ in range(rng.randint(1, 8))]
        targets, seats = many.pop() if many else (targets, rng.randint(0, 60) if any(targets) else 0)
        plain = [0] * len(targets)
        for _ in range(seats):
            plain[max(range(len(targets)), key=lambda i: targets[i] / (2 * plain[i] + 1))] += 1
        assert mixture.apportion(targets, seats) == plain
    assert mixture.capped_targets([1, 99], [5, 1]) == [3.0, 97.0]


def test_mixture_takes_each_sources_share(documents):
    got = mixture.mix_sources(documents).join(documents.select("doc_id", "source").distinct(), "doc_id")
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= mixture.BLOCK_WORDS
    assert got.where("taken > 3 * size").count() == 0


def test_slots_are_a_permutation_and_sequences_can_be_found(documents):
    for total in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permute(np.arange(total), total, 5)) == list(range(total))
    shards = training_order.training_shards(documents, length=64, shard_sequences=50).cache()
    total = shards.agg(F.sum("sequences")).first()[0]
    assert shards.where("sequences < 50").count() <= 1
    assert len(training_order.read_sequence(shards, total - 1)) == 128
    assert training_order.read_sequence(shards, total) is None


def extracted(spark, pages, parts=3):
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
    return [r["text"] for r in page_text.extract_pages(table).orderBy("page_id").collect()]


def test_pages_keep_the_article_and_lose_what_repeats(spark):
    menu = "<nav><a>Home</a></nav>"
    page = lambda body: f"<html><head><title>T</title></head><body>{menu}{body}<footer>&copy; us</footer></body></html>"
    article = "<article><h1>A &amp; B</h1><p>One<br>two\n three<div class='comments'><p>Nice!</p></div><script>x<1</script></article>"
    assert extracted(spark, [page(article)] * 4 + [None, ""]) == ["A & B\n\nOne two three"] * 4 + ["", ""]
    repeated = prose(5, 30)
    pages = [page(f"<div>{repeated}</div><div>{prose(i, 25)}</div>") for i in range(10, 14)]
    assert extracted(spark, pages + pages[:1]) == [prose(i, 25) for i in (10, 11, 12, 13, 10)]
    assert extracted(spark, []) == []


def test_boilerplate_is_counted_over_the_whole_host(spark):
    # One passage on every page, some on only two, three or four pages far apart, and short ones that may repeat.
    passages = {400: prose(1000, 40)} | {n: prose(1000 + n, 20 + n) for n in (2, 3, 4)}
    pages = []
    for i in range(2 * page_text.GROUP_PAGES + 1):
        shared = [text for n, text in passages.items() if n == 400 or i % 150 == 7 * n and i // 150 < n]
        pages.append([*shared, prose(i, 5 + i % 60), "read on"])
    holders = {}
    words = [[w for block in page for w in block.split()] for page in pages]
    size = page_text.RUN_WORDS
    for i, own in enumerate(words):
        for k in range(len(own) - size + 1):
            holders.setdefault(tuple(own[k:k + size]), set()).add(i)
    expected = []
    for page, own in zip(pages, words):
        place = [n for n, block in enumerate(page) for _ in block.split()]
        runs = [k for k in range(len(own) - size + 1) if len(holders[tuple(own[k:k + size])]) >= page_text.RUN_PAGES]
        gone = {k + j for k in runs for j in range(size)}
        inside = {k + j for k in runs for j in range(size) if place[k] == place[k + size - 1]}
        kept = []
        for n in range(len(page)):
            at = [k for k in range(len(own)) if place[k] == n]
            if not gone.issuperset(at):
                kept.append(" ".join(own[k] for k in at if k not in inside))
        expected.append("\n\n".join(filter(None, kept)))
    assert passages[2] in expected[14] and passages[3] not in "".join(expected)
    html = ["".join(f"<div>{block}</div>" for block in page) for page in pages]
    assert extracted(spark, html) == extracted(spark, html, parts=1) == expected


def test_articles_lose_the_notices_that_their_host_repeats(spark):
    # Made-up pages: a notice around some articles and inside others, a teaser of an article with four editions, a shared passage.
    notice, lead, shared = prose(70, 24), prose(71, 30), prose(72, 30)
    page = lambda blocks, around="": f"<div class='newsletter'>{around}</div><article>{''.join(f'<p>{b}</p>' for b in blocks)}</article>"
    pages = [([prose(80 + i, 40)], notice if i % 2 else lead) for i in range(8)]
    pages += [([prose(90 + i, 40), notice, shared, prose(100 + i, 9)], "") for i in range(4)]
    pages += [([lead, prose(110, 200), f"Edition {i}"], "") for i in range(4)] + [([notice], "")]
    expected = ["\n\n".join(b for b in blocks if b != notice or len(blocks) == 1) for blocks, _ in pages]
    html = [page(*p) for p in pages]
    assert extracted(spark, html) == extracted(spark, html, parts=1) == expected


def test_replies_hang_on_what_they_quote(spark):
    # Made-up mail.
    mail = [(1, 1, "Shall we meet?"), (2, 2, "On Monday Ann wrote:\n> Shall  we\n> meet?\n\nYes."), (3, 3, ">> Shall we meet?\n> Yes.\nGood."),
            (4, 4, None), (5, 5, "> never said\nWhat?")]
    got = quoted_threads.link_quotations(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()
    assert [(r["conversation_id"], r["depth"], r["message_id"], r["text"]) for r in got] == [
        (1, 0, 1, "Shall we meet?"), (1, 1, 2, "Yes."), (1, 2, 3, "Good."), (4, 0, 4, ""), (5, 0, 5, "What?")
    ]


def test_conversations_that_share_messages_stay_apart(spark):
    # Made-up mail: conversations that open alike, two at a time, and one message that quotes only what lies two levels back.
    mail, expected = [], {}
    for i in range(0, 400, 2):
        for k, name in enumerate((f"Order {i}", f"Order {i + 1}")):
            a, b, c, d = (10 * i + 5 * k + n for n in range(4))
            mail += [
                (a, 100 * i + k, f"{name}\n\nWhere is my invoice?"), (b, 100 * i + 10 + k, f"> {name}\n>\n> Where is my invoice?\n\nWe will look."),
                (c, 100 * i + 20 + k, f">> {name}\n>>\n>> Where is my invoice?\n\n> We will look.\n\nThanks."),
                (d, 100 * i + 30 + k, ">> We will look.\n\nDone?" if k else "> Thanks.\n\n>> We will look.\n\n>>> Where is my invoice?\n>>>\n>>> " + name),
            ]
            expected |= {a: None, b: a, c: b, d: c}
    mail += [(10_000 + i, 10**6 + 2 * i + k, text) for i, (k, text) in enumerate([(0, "Hello?"), (0, "> Hello?\n\nYes?")] * 300)]
    expected |= {10_000 + i: 10_000 + i - 1 if i % 2 else None for i in range(600)}
    got = quoted_threads.link_quotations(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == expected
