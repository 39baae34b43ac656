"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from dayloom.llm import alignment
from dayloom.llm.token_ids import as_bytes


def plain_groups(text, a, names, b):
    """Groups as pairs of id lists, from whole texts and byte offsets."""
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [as_bytes(names[i]) for i in ids_a]
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(ids_b, pieces)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends = []
    for parts in (bytes_a, bytes_b):
        total, own = 0, []
        for part in parts:
            total += len(part)
            own.append(total)
        ends.append(own)
    groups, x, y = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        to_x, to_y = ends[0].index(end, x) + 1, ends[1].index(end, y) + 1
        groups.append((ids_a[x:to_x], ids_b[y:to_y]))
        x, y = to_x, to_y
    return groups


def reference(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    names = {i: piece for piece, i in a.get_vocab().items()}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = {doc: plain_groups(text, a, names, b) for doc, text in texts}
    links = {doc: Counter((x, y) for ga, gb in own for x in ga for y in gb) for doc, own in groups.items()}
    count = Counter(pair for own in links.values() for pair in own)
    top = {}
    for (x, _), n in count.items():
        top[x] = max(top.get(x, 0), n)
    rows = set()
    for doc, own in groups.items():
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in own)
        rows.add((doc, sum(len(ga) for ga, _ in own), sum(len(gb) for _, gb in own), len(own),
                  sum(links[doc].values()), hashlib.sha256(text.encode()).hexdigest() if text else "",
                  sum(n for p, n in links[doc].items() if count[p] == top[p[0]]),
                  sum(n * count[p] for p, n in links[doc].items())))
    return rows


def test_documents_and_odd_texts(spark, data_root):
    draw = random.Random(5)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(
        os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()]
    odd = [None, "", " ", "  two  spaces ", "a▁b", "<|endoftext|> and <s>", "tab\t x\n\n  y", "日本語の文章。" * 9,
           "  x", "é́ 🙂🙂 \x00 \x85 z", "x " * 3000, "abc" * 4000, "docs", "docs", "ﬁ ① ｆｕｌｌ"]
    odd += ["".join(draw.choices("ab é\n\t'1.▁🙂 ", k=draw.randrange(1, 40))) for _ in range(400)]
    docs += [(-1 - i, text) for i, text in enumerate(odd)]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, places int").repartition(3)
    got = {tuple(r) for r in alignment.aligned(frame).collect()}
    assert got == reference(docs)


def test_groups_of_many_tokens_are_counted_by_distinct_ids(monkeypatch):
    pair = alignment.token_pair(alignment.default_tokenizer(), alignment.default_pieces())
    texts = ["日本語の文章。" * 30, "été 東京 🙂🙂🙂 " * 20]

    def links():
        found = alignment.merged(*pair(texts))
        total = Counter()
        for text, a, b, n in zip(found.text, found.a, found.b, found.times):
            total[text, a, b] += n
        return total

    whole = links()
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    assert links() == whole


def test_groups_as_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "hello"), (2, None)], "doc_id long, text string")
    rows = dict(alignment.token_groups(docs).collect())
    assert rows[2] == "" and rows[1].count("|") == 1
    assert alignment.aligned(docs.limit(0)).count() == 0
