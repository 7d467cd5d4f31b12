"""Token alignment against a plain version that works on whole texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airlens.llm import alignment
from airlens.llm.encoding import tokenizer_file
from airlens.sources.storage import new_run_folder

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def whole_text_groups(texts):
    """Groups of each text by comparing all prefixes of both token sequences."""
    first, second = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbol = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printable}))}
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False), second.encode(text or "")
        ta = [bytes(symbol[c] for c in t) for t in a.tokens]
        tb = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or not b"".join(ta) == b"".join(tb) == (" " + text).encode():
            yield []
            continue
        groups, i, j = [], 0, 0
        while i < len(ta):
            k, m = i + 1, j + 1
            while sum(map(len, ta[i:k])) != sum(map(len, tb[j:m])):
                if sum(map(len, ta[i:k])) < sum(map(len, tb[j:m])):
                    k += 1
                else:
                    m += 1
            groups.append((a.ids[i:k], b[j:m]))
            i, j = k, m
        yield groups


def described(rows):
    groups = list(whole_text_groups(r.text for r in rows))
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for row, own, linked in zip(rows, groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        yield (
            row.doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(linked.values()),
            sum(n for (x, y), n in linked.items() if counts[x, y] == highest[x]),
            sum(n * counts[p] for p, n in linked.items()), sha256(text.encode()).hexdigest() if own else "",
        )


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r))


@pytest.mark.parametrize("most", [alignment.BROADCAST_PAIRS, 10])
def test_alignment_equals_that_of_whole_texts(spark, odd_docs, most):
    # Made-up texts with white space, symbols and names of control tokens in odd places.
    texts = [
        "Hello  world,\n\n next line.\tTab \r\n end ", " leading", "x　 y  z", "a▁b", "<s> <|endoftext|> <0x41>",
        "naïve café 你好 🙂 Übergrößenträger", "\n\n", " ", "1234567 + 89", "internationalization's o'clock", "a\x00b",
    ]
    docs = spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text").where("length(text) < 9000 or text is null"))
    path = new_run_folder(spark, "test-pairs")
    alignment.align_documents(docs, A, B).write.parquet(f"{path}/documents")
    aligned = spark.read.parquet(f"{path}/documents")
    alignment.pair_counts(aligned).write.parquet(f"{path}/pairs")
    found = alignment.with_counts(aligned, spark.read.parquet(f"{path}/pairs"), most=most)
    assert found.columns == COLUMNS
    assert ordered(found.collect()) == ordered(described(docs.collect()))


def test_real_documents_and_an_empty_table(spark, no_docs):
    from airlens.llm import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert ordered(jobs.aligned_tokens(spark, folder).collect()) == ordered(described(jobs.documents(spark, folder).collect()))
    nothing = alignment.align_documents(no_docs, A, B)
    assert alignment.with_counts(nothing, alignment.pair_counts(nothing)).count() == 0
