"""Links between two tokenizers equal those found byte by byte."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from transitlake.llm import alignment as A

from .rows import documents, no_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _cut(text):
    """Token ids and bytes of both sides, or nothing if the text isn't spelt out."""
    tools = A.Tokenizers(*FILES)
    library, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    library.encode_special_tokens = True

    def cut(text):
        a = library.encode(f" {text}", add_special_tokens=False).ids
        sides = [[(i, tools.a_entries[i].as_py()) for i in a],
                 [(i, tools.b_entries[i].as_py()) for i in pieces.encode(text)]]
        whole = f" {text}".encode()
        return sides if text and all(b"".join(t for _, t in s) == whole for s in sides) else [[], []]

    return [cut(t or "") for t in text]


def _expected(texts):
    found = []
    for sides in _cut(texts):
        spans = []
        for side in sides:
            end, own = 0, []
            for i, token in side:
                own.append((i, end, end := end + len(token)))
            spans.append(own)
        a, b = spans
        links, first = Counter(), 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            for j, s, e in b[first:]:
                if s >= end:
                    break
                links[i, j] += e > start
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts, strict=False)] if len(a) < 3000 else None
        found.append((len(a), len(b), len(cuts), links, groups))
    total = sum((links for *_, links, _ in found), Counter())
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, n_groups, links.total(), sum(n for p, n in links.items() if total[p] == most[p[1]]),
             sum(n * total[p] for p, n in links.items()),
             groups and hashlib.sha256(";".join(groups).encode()).hexdigest())
            for n_a, n_b, n_groups, links, groups in found]


@pytest.mark.parametrize("block_bytes", [4000, 8 << 20])
def test_documents_equal_a_count_by_bytes(spark, block_bytes):
    # Made-up odd texts: special strings, bytes without a piece, characters that a model may fold.
    odd = ["<s> </s> <|endoftext|> <0x41>", "▁ a▁b", "ﬁ ½ Ⅳ", "  two  spaces ", "a\tb\nc\r\n", "日本語 🙂🙂", "\x00\x01"]
    rows = [tuple(r)[:2] for r in documents(spark).collect()] + [(900 + i, t) for i, t in enumerate(odd)]
    rows = [(-i, t) for i, (_, t) in enumerate(rows)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: tuple(r)[1:] for r in A.aligned(A.alignment_blocks(frame, *FILES, block_bytes)).collect()}
    want = _expected([t for _, t in rows])
    assert len(got) == len(rows)
    for (i, text), (*figures, digest) in zip(rows, want, strict=True):
        assert got[i][:6] == tuple(figures), text
        if figures[0] == 0:
            assert got[i][6] == ""
        elif digest:
            assert got[i][6] == digest, text


def test_nulls_repeats_and_no_documents(spark):
    rows = documents(spark)
    assert A.aligned(A.alignment_blocks(rows, *FILES)).count() == rows.count()
    assert A.aligned(A.alignment_blocks(no_documents(spark), *FILES)).count() == 0


def test_pair_counts_tell_documents_from_links(spark):
    frame = spark.createDataFrame([(i, "the the the the the") for i in range(20)], "doc_id long, text string")
    counts = A.pair_counts(A.alignment_blocks(frame, *FILES)).collect()
    assert [(r["docs"], r["links"], r["best"]) for r in counts] == [(20, 100, True)]
