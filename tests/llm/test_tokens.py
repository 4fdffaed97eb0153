import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from tokenizers import Tokenizer

from courtside.llm import bpe, pretokenize, token_files
from tests.llm.rows import ODD_TEXTS, documents, sentence

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference():
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def test_pieces_match_the_pattern_on_random_signs():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aB1 \n\t'strevmld  é½ 　!中", k=rng.randint(0, 30))) for _ in range(20_000)]
    texts += [f"a{chr(c)}1" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    ids, before = bpe.encode_texts(texts, pretokenize.Splitter(), bpe.PieceCache(bpe.rank_merger(bpe.read_ranks(RANKS)), limit=500))
    want = reference()
    for i, text in enumerate(texts):
        assert ids[before[i] : before[i + 1]].tolist() == want.encode_ordinary(text), repr(text)


def test_documents_round_trip(spark):
    texts = [*ODD_TEXTS, sentence(random.Random(2), 400)]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 5"))  # one repeated row
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, RANKS).collect()}
    want, tokens = reference(), {i: t for t, i in bpe.read_ranks(RANKS).items()}
    for i, text in enumerate(texts, 1):
        data = (text or "").encode()
        assert rows[i].ids == want.encode_ordinary(text or "")
        for start, end in ((0, len(data)), (3, 9), (len(data), len(data))):
            assert bpe.text_between(rows[i].ids, rows[i].offsets, start, end, tokens) == data[start:end]
    digests = bpe.token_digests(docs, RANKS)
    assert digests.count() == len(texts) + 1
    for r in digests.collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id - 1] or "").encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, rows[r.doc_id].ids)).encode()).hexdigest()
    assert bpe.token_digests(docs.limit(0), RANKS).count() == 0


def test_token_files_hold_all_ids_in_order(spark, scratch):
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), 50) for i in range(200))]
    docs = documents(spark, texts).repartition(7)
    token_files.write_token_files(docs, VOCABULARY, f"{scratch}/tokens", end_id=2)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect())
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    assert [r.doc_id for r in rows] == list(range(1, len(texts) + 1))
    for row, text in zip(rows, texts):
        assert row.ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += len(row.ids)
    sums = token_files.token_checksums(token_files.read_token_files(spark, f"{scratch}/tokens"))
    assert {r.doc_id: r.ids_crc32 for r in sums.collect()} == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}
    small = token_files.read_token_files(spark, f"{scratch}/tokens", with_ids=False)
    assert "ids" not in small._jdf.queryExecution().executedPlan().toString()


def test_token_files_have_dictionaries_and_page_indexes(spark, scratch):
    docs = documents(spark, [sentence(random.Random(i), 80) for i in range(50)])
    token_files.write_token_files(docs, VOCABULARY, f"{scratch}/tokens", end_id=2)
    files = [f for f in os.listdir(f"{scratch}/tokens") if f.endswith(".parquet")]
    for name in files:
        group = pq.ParquetFile(f"{scratch}/tokens/{name}").metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert columns["ids"].has_dictionary_page
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_empty_table_gives_no_tokens(spark, scratch):
    token_files.write_token_files(documents(spark, ["a"]).limit(0), VOCABULARY, f"{scratch}/tokens", end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/tokens").count() == 0
