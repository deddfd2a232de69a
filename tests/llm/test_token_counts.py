"""Token counts against the tokenizer libraries themselves."""

import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sitepulse.llm.token_counts import PreTokenLengths, count_tokens
from sitepulse.llm.tokens import Encoder, tokenizer_path


def texts(prose):
    r = random.Random(5)
    letters = list("  \n\t'sa1.é̀漢😀\r²½_-ßЖª一三\x85\x1c ") + ["<|endoftext|>", "'re", " "]
    return ([None, "", " ", prose(1, 5000), "a" * 50_000, prose(2, 50), prose(2, 50)]
            + ["".join(r.choices(letters, k=r.randint(1, 40))) for _ in range(3000)])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(make_docs, prose, name):
    path, rows = tokenizer_path(name), texts(prose)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    else:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(library.encode(t))
    got = {r.doc_id: r for r in count_tokens(make_docs(rows), path).collect()}
    for i, t in enumerate(rows):
        want = count(t or "")
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((t or "").encode()), want > 1024), t


def test_two_million_spaces():
    with open(tokenizer_path("byte_bpe_50k.json"), "rb") as f:
        encoder = Encoder(f.read())
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for text in (" " * 2_000_000, "a" + "\n " * 400_000 + "b"):
        want = library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text).tolist() == want
        assert PreTokenLengths(encoder, {}).count(text) == len(want)


def test_empty_table_and_null_ids(make_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    assert count_tokens(make_docs([]), path).collect() == []
    assert [tuple(r) for r in count_tokens(make_docs(["a b"], [None]), path).collect()] == [(None, 3, 2, False)]
