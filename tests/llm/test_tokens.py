"""Token ids and counts against the libraries that define them."""

from __future__ import annotations

import os

import tiktoken
from tokenizers import Tokenizer

from corpus_samples import no_docs, odd_docs, odd_texts, tokenizers_dir
from churnwatch.llm import byte_pairs, prefix_counts
from churnwatch.llm.pretokens import split_patterns

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def test_ids_match_the_library_and_decode_to_the_text(odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.read_ranks(path))
    coded = byte_pairs.encode_texts(odd_docs, path)
    assert coded.columns == ["doc_id", "lang", "source", "key", "ids"]
    rows = {r["doc_id"]: r for r in byte_pairs.decode_ids(coded, path).collect()}
    for doc in odd_docs.collect():
        text = doc["text"] or ""
        assert rows[doc["doc_id"]]["ids"] == library.encode_ordinary(text)
        assert bytes(rows[doc["doc_id"]]["decoded"]) == text.encode()


def test_perfect_hash_has_one_slot_per_token(tokenizers_dir):
    ranks = byte_pairs.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    table = byte_pairs.PerfectHash(ranks)
    assert table.size == len(ranks) and None not in table.tokens
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert table.get(b"no such token at all") == -1


def test_no_documents_give_no_rows(no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    assert byte_pairs.token_digests(no_docs, path).count() == 0
    assert prefix_counts.prefix_counts(
        no_docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0


def test_every_prefix_has_the_count_of_encoding_it_alone(tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counter = prefix_counts.PrefixCounter(*prefix_counts.read_vocabulary(path), split_patterns())
    special = ["a<|endoftext|>b  <|endoftext|>", "<|endoftext|>  x <|endof", "\n\n<|endoftext|>\n"]
    for text in [t for t in odd_texts if t and len(t) < 400] + special:
        counts = counter.counts(text)
        for end in range(1, len(text) + 1):
            want = len(library.encode(text[:end], add_special_tokens=False).ids)
            assert counts[end - 1] == want, (text, end)


def test_what_fits_into_a_limit(odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in prefix_counts.prefix_counts(odd_docs, path, limits=(5,), keep_counts=True).collect():
        text, fits = texts[row["doc_id"]], row["fits"][5]
        assert row["n_bytes"] == len(text.encode()) and len(row["counts"]) == len(text)
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert len(library.encode(text[:fits], add_special_tokens=False).ids) <= 5
        assert all(n > 5 for n in row["counts"][fits:])
