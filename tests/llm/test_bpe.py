import os
import random

import numpy as np
import pytest
from conftest import prose
from tokenizers import Tokenizer

from kpiforge.llm import bpe


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(spark_rows, rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_ids = lambda row: (row[0] is None, row[0] or 0, row[1])
    wanted = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(((r["doc_id"], bytes(r["ids"]), r["text"]) for r in spark_rows), key=by_ids) == sorted(wanted, key=by_ids)


def test_equals_the_library_and_decodes_to_the_text(documents_of, odd_rows, tokenizer_file):
    """Shared passages at different places, contractions, runs of blanks, special tokens and text without any blank."""
    rng = random.Random(3)
    passage = prose(rng, 2000)
    rows = [
        *odd_rows, (None, "no id", "a"),
        *[(20 + i, prose(rng, rng.randrange(200)) + passage + " they're don't\n\n   " * i, "a") for i in range(20)],
        (50, "漢字かな交じり文、" * 4000, "a"), (51, "a" * 70_000, "a"), (52, " " * 50_000 + "x", "a"), (53, "x<|endoftext|>y <|endof" * 900, "a"),
        (54, "".join(chr(rng.choice([9, 32, 39, 65, 114, 115, 116, 160, 233, 0x3000, 0x1F600])) for _ in range(30_000)), "a"),
    ]
    check(bpe.decode_documents(bpe.encode_documents(documents_of(rows))).collect(), rows, tokenizer_file)
    assert bpe.encode_documents(documents_of([])).count() == 0


def test_shared_passages_give_shared_chunks():
    rng = random.Random(4)
    passage = prose(rng, 5000).encode()
    texts = [prose(rng, n).encode() + passage for n in (10, 300, 700)]
    chunks = [{t[a:b] for a, b in zip([0, *ends], ends)} for t, ends in zip(texts, bpe.chunk_ends(texts))]
    shared = set.intersection(*chunks)
    assert sum(map(len, shared)) > 0.8 * len(passage)
    assert all(b"".join(t[a:b] for a, b in zip([0, *ends], ends)) == t for t, ends in zip(texts, bpe.chunk_ends(texts)))


def test_cuts_anywhere_are_repaired(tokenizer_file):
    """However a text is cut, its tokens come out as if it had been encoded whole."""
    vocabulary, rng = bpe.Vocabulary(tokenizer_file), random.Random(5)
    texts = ["it's what they'll've said:\n\n  <|endoftext|> 12345 naïve   words " * 3, prose(rng, 80), "无空格的文字" * 30, "don't" * 40]
    documents = []
    for text in texts * 25:
        cuts = sorted(rng.sample(range(1, len(text)), 6))
        documents.append([vocabulary.encode(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])])
    for ids, text in zip(bpe.repair(documents, vocabulary), texts * 25):
        assert ids.tolist() == vocabulary.encode(text).tolist() == vocabulary.long.encode(text, add_special_tokens=False).ids
