import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import alignment
from tidewater.llm.alignment import align, link_counts, link_strength, shared_ends
from tidewater.llm.encoding import byte_characters


def test_shared_ends_of_random_cuts():
    numbers = random.Random(3)
    for size in [1, 2, 5, 60, 3000]:
        for share in (0.1, 0.5, 0.97):
            a, b = ([x for x in range(1, size) if numbers.random() < share] + [size] for _ in "ab")
            both = sorted(set(a) & set(b))
            assert shared_ends(a, b) == ([a.index(x) + 1 for x in both], [b.index(x) + 1 for x in both])


def by_hand(text, tokenizer, pieces):
    """Groups by comparing every end of one side with all of the other."""
    letter = {c: b for b, c in enumerate(byte_characters())}
    whole = (" " + text).encode()
    a = [(i, bytes(letter[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not text or not b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
        return [], [], []
    ends = [[sum(len(x) for _, x in side[:k + 1]) for k in range(len(side))] for side in (a, b)]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        to_i, to_j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(([x for x, _ in a[i:to_i]], [x for x, _ in b[j:to_j]]))
        i, j = to_i, to_j
    return a, b, groups


@pytest.fixture(scope="module")
def files(vocabulary):
    return vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


def test_equal_to_comparing_all_ends(spark, odd_docs, files):
    tokenizer, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    size_b = pieces.get_piece_size()
    rows = [(r.doc_id, *by_hand(r.text or "", tokenizer, pieces)) for r in odd_docs.collect()]
    count = Counter((a[-1], b[-1]) for *_, groups in rows for a, b in groups)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    wanted = Counter()
    for doc_id, a, b, groups in rows:
        told = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        links = [(x[-1], y[-1]) for x, y in groups]
        wanted[doc_id, len(a), len(b), len(groups), told, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)] += 1
    aligned = align(odd_docs, *files)
    assert Counter(map(tuple, link_strength(aligned, link_counts(aligned, size_b), size_b).collect())) == wanted
    digests = {r.doc_id: r.groups for r in align(odd_docs, *files, digest=True).collect()}
    assert digests[0] == "" and digests[5] == hashlib.sha256(next(k[4] for k in wanted if k[0] == 5).encode()).hexdigest()


def test_no_documents(spark, no_docs, files):
    aligned = align(no_docs, *files)
    assert link_strength(aligned, link_counts(aligned, 32000), 32000).collect() == []


def test_links_are_counted_in_short_batches(spark, tmp_path, monkeypatch):
    largest = []

    def counted(aligned, size_b):
        sizes = aligned.select("links").mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n bigint")
        largest.append(max(r.n for r in sizes.collect()))
        return link_counts(aligned, size_b)

    monkeypatch.setattr(alignment, "link_counts", counted)
    pq.write_table(pa.table({"doc_id": range(1500), "text": ["some words"] * 1500}), tmp_path / "documents.parquet")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert alignment.run_alignment(spark, str(tmp_path)).count() == 1500
    assert largest[0] <= 512 and spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
