import bisect
import os
import random
import zlib
from bisect import bisect_left
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from conftest import prose
from tokenizers import Tokenizer

from kpiforge.llm import packing
from kpiforge.llm.packing import pack_documents, plan_sequences, token_ids

SIZE = 4096


def check_round_trip(rows, pieces):
    """The pieces rebuild each text's token ids and lie in their sequences without gaps or overlap."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, start in enumerate(range(0, len(ids), SIZE)):
            piece = ids[start : start + SIZE]
            wanted.append((i, k, start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())))
    order = lambda row: [(x is None, x) for x in row]
    assert sorted((tuple(p)[:5] for p in pieces), key=order) == sorted(wanted, key=order)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SIZE
    return len(sequences)


def test_round_trip_and_few_sequences(documents_of):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice([1, 20, 150, 400, 900, 2500])), "a") for i in range(600)]
    pieces = pack_documents(documents_of(rows)).collect()
    used = check_round_trip(rows, pieces)
    assert used <= 1.02 * sum(p["length"] for p in pieces) / SIZE + 1


def test_odd_rows_and_empty_tables(documents_of, odd_rows):
    rows = [*odd_rows, (None, "no id", "a")]
    check_round_trip(rows, pack_documents(documents_of(rows)).collect())
    assert pack_documents(documents_of([])).count() == 0


def sequences_of(lengths, size=SIZE):
    """The number of sequences of the plan, after checking that it places every piece without overfilling any."""
    values, counts = np.unique(lengths, return_counts=True)
    plan = plan_sequences(values, counts, size)
    filled, placed = defaultdict(int), defaultdict(int)
    for i, (length, rank, first, each, _) in enumerate(plan):
        last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[np.searchsorted(values, length)]
        for k in range(last - rank):
            filled[first + k // each] += length
        placed[length] += last - rank
    assert placed == dict(zip(values.tolist(), counts.tolist())) and max(filled.values()) <= size
    return len(filled)


def best_fit(lengths, size=SIZE):
    """Longest pieces first, each into the fullest sequence that takes it."""
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        k = bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(k) if k < len(rooms) else size) - length)
    return len(rooms)


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).integers(1100, 2600, 20_000), np.random.default_rng(2).integers(1, 4097, 20_000),
    np.array([4096] * 9 + [1] * 30),
])
def test_never_more_sequences_than_best_fit(lengths):
    assert sequences_of(lengths) <= best_fit(lengths)


def test_program_finds_lengths_that_belong_together():
    """Three pieces of about 1365 fill a sequence, or 2700 with 1366; best fit alone puts them into worse company."""
    lengths = np.random.default_rng(3).choice([1366, 1365, 1300, 2700, 2048, 2049, 700], 20_000)
    assert sequences_of(lengths) < 0.97 * best_fit(lengths)


def test_plan_of_nothing():
    assert len(plan_sequences(np.array([], np.int64), np.array([], np.int64), 100)) == 0


def test_words_tokenised_together_equal_words_alone():
    """Words that hold the mark between words, special tokens, and letters whose lower case depends on their place."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a\x01b \x01 x\x01 y", "ΣΑΣ Σ́ é ﬁ İstanbul", "x<|endoftext|>y <|endoftext|> don't 12'll", "\x01", "", *[prose(random.Random(k), 300) for k in range(5)]]
    tokenizer = Tokenizer.from_file(file)
    for text, ids in zip(texts, next(token_ids(iter([texts]), file))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_case_and_punctuation_are_not_tokenised_anew():
    """Words that differ from known ones only in case or in the punctuation behind them reach the tokeniser no more; marks
    that belong to a letter, digits and other scripts are still seen whole."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing._Words(file)
    asked = []
    encode = words.tokenizer.encode_batch_fast
    words.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **options: asked.extend(texts) or encode(texts, **options))
    for text in ("harbour, schön!!", "Harbour, HARBOUR!! schön, SCHöN!! harbour,"):
        seen = len(asked)
        for word in text.encode().split():
            words[word]
        words.learn()
    assert seen and len(asked) == seen
    odd = ["H̱, T̈! W̊", "İ, İ! ÉÈ. é, ×, a×, ªº.", "it's IT'S, 's S' d'", "a1, 1! x² Ωμ, Жж! 漢字,  a,", "á, ́, ,a a,b", "\x01, a\x01,"]
    tokenizer = Tokenizer.from_file(file)
    for text, ids in zip(odd, next(token_ids(iter([odd]), file))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
