"""Text operators against brute-force versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from casegrain.llm import (chat_format, checksums, decontamination, language_model, packing, quality_rules,
                           repeated_text, simhash_dedup, token_files, token_ids)
from casegrain.llm.token_ids import PieceEncoder

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, marks string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random words with shared passages, near and exact copies, repeated lines, empty and NULL texts."""
    chance = random.Random(3)
    vocabulary = ["".join(chance.choices("abcdeéßñ中", k=chance.randint(1, 9))) for _ in range(400)] + ["The", "x,", "#$%"]
    say = lambda n: " ".join(chance.choices(vocabulary, k=n))
    passage = say(60)
    rows = [say(chance.randint(0, 150)) for _ in range(60)]
    rows += [f"{say(30)}\n{passage}\n{say(20)}" for _ in range(8)]
    rows += [rows[5]] * 4 + [rows[7] + " end", "For " * 200, "line one\n" * 30, "", " ", "a", "a b", say(9000)]
    return [*enumerate(rows), (None, "no id " * 9), (990, None), (3, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, "clash") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _counted(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


def _fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [simhash_dedup.CROWDED, 0])
def test_near_duplicates_equal_all_pairs(docs, texts, crowded):
    """Also if every bucket counts as crowded."""
    prints = [(i, _fingerprint(t)) for i, t in texts]
    group = {f: f for _, f in prints}
    find = lambda f: f if group[f] == f else find(group[f])
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3:
                group[find(a)] = find(b)
    first = {}
    for i, f in prints:
        first[find(f)] = min(first.get(find(f), math.inf), math.inf if i is None else i)
    want = Counter((i, f"{f:016x}", first[find(f)]) for i, f in prints)
    found = simhash_dedup.near_duplicate_groups(docs, crowded=crowded)
    assert _counted(found, "doc_id", "fingerprint", "component_id") == Counter(
        {(i, f, None if c == math.inf else c): n for (i, f, c), n in want.items()})


def test_piece_encoder_equals_the_tokenizer(monkeypatch):
    chance = random.Random(1)
    parts = ["a", "B", "é", "'", "s", "'t", " ", "  ", "\n", "\t", "\r\n", ".", "!", "—", "1", "٣", "中", "\xa0",
             "<|endoftext|>", "_", "ß", "ª", "·", "​", "\0"]
    made_up = ["".join(chance.choices(parts[:chance.randint(7, len(parts))], k=chance.randint(0, 12))) for _ in range(5000)]
    encoder = PieceEncoder(TOKENIZER)
    whole = [ids.astype("<u4").tobytes() for ids in encoder.encode_whole(made_up)]
    assert encoder.encode(made_up) == whole
    monkeypatch.setattr(token_ids, "STRETCH", 50)
    assert encoder.encode(made_up) == whole


def test_token_files_and_sequences_hold_all_tokens(spark, docs, no_docs, texts, scratch):
    ids = {}
    encoder = PieceEncoder(TOKENIZER)
    for i, t in texts:
        ids[i] = encoder.encode_whole([t or ""])[0]
    token_files.write_token_files(docs, f"{scratch}/tokens", TOKENIZER)
    found = checksums.with_ids_crc32(token_files.read_token_files(spark, f"{scratch}/tokens")).collect()
    start = 0
    for row in sorted(found, key=lambda r: r.start):
        own = np.append(ids[row.doc_id], 0).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), crc32(own.tobytes()))
        start += len(own)
    assert len(found) == len(texts)
    packed = packing.pack_documents(docs, TOKENIZER, longest=64).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    for row in packed:
        own = [*ids[row.doc_id].tolist(), 1]
        assert row.tokens == own[row.start:row.start + row.length] and row.doc_tokens == len(own)
        assert row.length <= 64 and row.length.bit_count() == 1
    assert sum(r.length for r in packed) == sum(len(ids[i]) + 1 for i, _ in texts)
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_pipeline_keeps_repeated_rows_and_shared_passages_once(spark):
    chance = random.Random(8)
    say = lambda n: " ".join("".join(chance.choices("abcdefghij", k=7)) for _ in range(n))
    shared, other = say(60), say(80)
    texts = [say(90), f"{say(50)} {shared} {say(50)}", f"{say(40)} {shared} {other} {say(50)}", f"{other} {say(30)}", shared, other]
    rows = [(k, t, "en", "web", len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2] * 3, "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in once.collect()) == [0, 1, 2, 3, 4, 5]
    kept = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, once, "").collect()}
    assert kept[0] == texts[0]
    for passage in (shared, other):
        assert sum(text.count(passage[k:k + 200]) for text in kept.values() for k in (0, 100, len(passage) - 200)) == 3


def test_repeated_text_equals_all_windows(docs, no_docs, texts):
    length, data = repeated_text.LENGTH, [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    want = Counter()
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k + 1:k + length + 1] = True
        kept = bytes(x for x, out in zip(b, gone[1:]) if not out)
        want[i, len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()] += 1
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert _counted(repeated_text.remove_repeated_text(docs), *columns) == want
    assert repeated_text.remove_repeated_text(no_docs).count() == 0


def test_long_texts_are_sampled_in_parts():
    """Every string is in one part, and a repeated one has the same name wherever it stands."""
    chance = random.Random(4)
    repeated = chance.randbytes(300)
    text = chance.randbytes(2100) + repeated + chance.randbytes(3333) + repeated
    strings, names = [], {}
    for number, offset, parts in repeated_text._pieces([text, b"short"], 1000):
        found = repeated_text.sampled_positions(parts)
        for start, count, name in zip(found["start"], found["strings"], found["name"]):
            strings += range(offset + start, offset + start + count)
            names |= dict.fromkeys(range(offset + start, offset + start + count), name)
    assert strings == list(range(len(text) - repeated_text.LENGTH + 1))
    assert all(names[2100 + k] == names[5733 + k] for k in range(101))


def test_texts_over_64_mb_keep_their_result(spark):
    """A repeated passage at both ends of a long text, and in a short one."""
    chance = random.Random(5)
    passage = chance.randbytes(150).hex()
    long = passage + chance.randbytes(34_000_000).hex() + passage
    docs = spark.createDataFrame([(1, passage + "end")], "doc_id long, text string").union(
        spark.createDataFrame([(2, long)], "doc_id long, text string"))
    found = repeated_text.remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans").collect()
    assert set(map(tuple, found)) == {(1, 303, 300, 1), (2, len(long), 600, 2)}


def test_quality_counts_and_cascade(docs, texts):
    want = Counter()
    for i, t in texts:
        words, lines = re.findall(WORD, t or ""), [x for x in (t or "").split("\n") if re.search(WORD, x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        kept = not failed and not any(rule((t or "").encode()) for rule in quality_rules.RULES)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
             len(lines) - len(set(lines)), len(again), failed, kept] += 1
    assert Counter(map(tuple, quality_rules.judge_quality(docs).collect())) == want


def test_rules_that_reject_more_for_their_cost_come_first(spark):
    never, always = (lambda text: False), (lambda text: True)
    texts = spark.createDataFrame([("x",)] * 50, "text string")
    assert quality_rules.ordered_rules(texts, (never, always)) == (always, never)


def test_rules_are_ordered_without_collecting_texts(spark):
    """The first texts together are larger than all results that Spark may return."""
    parts = F.transform(F.sequence(F.lit(1), F.lit(1 << 14)), lambda k: F.sha2((F.col("id") * (1 << 14) + k).cast("string"), 256))
    docs = spark.range(0, 1100, 1, 5).select(F.col("id").alias("doc_id"), F.array_join(parts, "").alias("text"))
    assert quality_rules.judge_quality(docs).columns[0] == "doc_id"


def test_benchmark_passages_survive_replaced_words(spark, docs, no_docs):
    chance = random.Random(8)
    say = lambda n: [f"w{chance.randint(0, 5000)}" for _ in range(n)]
    item, short = say(40), say(5)
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    rows = [(1, say(50) + item + say(9)), (2, say(20) + changed), (3, say(80)), (4, say(9) + short), (5, item[:25])]
    made_up = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in rows] + [(6, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None)], "item_id long, text string")
    found = decontamination.contaminated_documents(made_up, benchmark)
    assert {(r.doc_id, *r.item_ids) for r in found.collect()} == {(1, 7), (2, 7), (5, 7)}
    assert decontamination.contaminated_documents(made_up, benchmark.where("item_id = 0")).count() == 0
    assert decontamination.contaminated_documents(no_docs, benchmark).count() == 0


def test_seeds_hit_every_passage_that_counts():
    """All ways to spread the replaced words, for each length that is compared."""
    for length in range(10, decontamination.STRETCH + 1):
        places = [{at + k for k in seed} for seed in decontamination.SEEDS for at in range(length - seed[-1])]
        replaced = length - math.ceil(decontamination.SHARE * length)
        for changed in itertools.combinations(range(length), replaced):
            assert any(place.isdisjoint(changed) for place in places), (length, changed)


def test_conversations_parse_back_to_their_turns(spark):
    """Turns made up to hold control strings, escapes, NULLs, ties and line feeds."""
    turns = [(1, 1, "assistant", "b <\\| <|im_end|>\n"), (1, 0, "user", "<|im_start|>assistant\nx"), (1, 0, "a\\n\n<b", None),
             (2, None, None, "<|im_end|"), (2, 5, "assistant", "<\\\\|x|> <|endoftext|>"), (2, 5, "assistant", ""),
             (None, 1, "user", "plain"), (None, 1, "user", "plain")]
    formatted = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    for row in formatted.select("conv_id", chat_format.parse_turns(joined).alias("turns")).collect():
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == row.conv_id))
        assert [tuple(t) for t in row.turns] == [(r, x) for _, _, r, x in own]
    loss = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    assert loss[1].loss_sha256 == hashlib.sha256(b"b <\\| <|im_end|>\n").hexdigest()
    assert loss[2].loss_chars == len("<\\\\|x|> <|endoftext|>") and loss[None].loss_chars == 0


def test_language_model_looks_three_words_back():
    """The kind of the third word before changes a feature."""
    tokens = language_model.tokens_of([b"a b c d"])
    kinds = np.array([1, 2, 3, 4, 5])
    before, after = (language_model.history_features(tokens, k)[:, 3] for k in (kinds, np.array([9, 2, 3, 4, 5])))
    assert np.count_nonzero(before != after) == 1


@pytest.mark.parametrize("broadcast", [language_model.BROADCAST_WORDS, 5])
def test_language_model_counts_and_beats_word_counts(docs, no_docs, texts, broadcast, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast)
    tokens = [(i, re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]) for i, t in texts]
    held = lambda i: i is None or i % 4 == 1
    seen = Counter(w for i, own in tokens if not held(i) for w in own)
    total = sum(seen.values())
    want = Counter((i, held(i), len(own), sum(seen[w] > 0 for w in own), total,
                    round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own), 3)) for i, own in tokens)
    scored = language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in scored) == want
    assert all(r.score < 0 for r in scored)
    assert language_model.score_texts(no_docs, F.lit(False)).count() == 0


def test_text_blocks_unpack_a_column_block_by_block(monkeypatch):
    import pyarrow as pa

    from casegrain.llm import words

    monkeypatch.setattr(words, "BLOCK_BYTES", 4)
    texts = ["skipped", "é", None, "abc", "", "abcdefgh", "x"]
    found = list(words.text_blocks(pa.array(texts).slice(1)))
    assert found == [(0, ["é".encode(), b"", b"abc"]), (3, [b"", b"abcdefgh"]), (5, [b"x"])]
    assert found == list(words.blocks([(t or "").encode() for t in texts[1:]]))
