"""Test that encoding, ORC storage and sequence packing reproduce the tokenizer's ids exactly."""

from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from cohortlens.errors import MissingInputError
from cohortlens.llm import packing, queries, token_files, tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc32,
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted

FRAGMENTS = [
    *"aZé1 .,'s\n\t\r!  \u0085\x1c😀",
    "'ll",
    *"#|-",
    "  ",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
ROWS = [
    (i * 7 % 41, prose(i, 30 * i, ("en", "de")[i % 2])) for i in range(41)
] + make_edge_case_rows(100)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return (
        tokens.load_encoder(Path(get_tokenizer_path(request.param)).read_text()),
        request.param,
    )


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(
        documents(spark, ROWS), "ids", "shard", "start", "curve_key"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def assert_encoding_matches_reference(encoder, tokenizer_name, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(text, tokenizer_name) for text in texts]


@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference(encoder, texts):
    assert_encoding_matches_reference(*encoder, texts)


def test_encoding_matches_reference_when_cache_is_full(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 50)
    for seed in range(3):
        assert_encoding_matches_reference(*encoder, [prose(seed, 200)])


def test_token_files_contain_all_documents_in_id_order(
    spark, table_dir, many_small_tasks
):
    actual = sorted(
        queries.token_round_trip(spark, table_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (row[0], len(ids := reference_token_ids(row[1])), crc32(ids)) for row in ROWS
    ]
    assert sort_rows((r.doc_id, r.n_tokens, r.ids_crc32) for r in actual) == sort_rows(
        expected
    )
    assert [(r.doc_id,) for r in actual] == sort_rows(row[:1] for row in ROWS)
    assert [r.start for r in actual] == [
        0,
        *np.cumsum([r.n_tokens for r in actual[:-1]]),
    ]


def test_token_files_have_stripes_and_support_predicate_pushdown(spark, folder):
    docs = documents(spark, [(i, prose(i, 25)) for i in range(6000)])
    token_files.write_tokens(docs, folder, stripe_bytes=1 << 16)
    files = [
        orc.ORCFile(path) for path in sorted(Path(folder, "documents").glob("part-*"))
    ]
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {token_files.ROW_INDEX_STRIDE}
    assert [i for file in files for i in file.read()["doc_id"].to_pylist()] == list(
        range(6000)
    )
    filtered_df = token_files.read_tokens(spark, folder).filter("doc_id = 4321")
    assert "EqualTo(doc_id,4321)" in get_query_plan(filtered_df)
    assert filtered_df.first().ids == reference_token_ids(prose(4321, 25))
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(docs, folder)


def test_stripes_have_run_length_encoded_ids_and_doc_id_bloom_filter(spark, folder):
    token_files.write_tokens(documents(spark, ROWS[:1]), folder)
    (path,) = [
        p for p in Path(folder, "documents").glob("part-*") if orc.ORCFile(p).nrows
    ]
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    doc_id_col, ids_col = (
        reader.getSchema().findSubtype(name).getId() for name in ("doc_id", "ids._elem")
    )
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(doc_id_col, "ROW_INDEX"), (doc_id_col, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(ids_col).getKind().name() == "DIRECT_V2"


def test_reading_incomplete_dataset_raises(spark, folder):
    with pytest.raises(MissingInputError):
        token_files.read_tokens(spark, folder)


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = packing.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_packing_fills_sequences_in_hilbert_order(spark, many_small_tasks):
    packed = packing.pack_documents(documents(spark, ROWS), sequence_tokens=100)
    pieces = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    token_stream, rebuilt_docs = [], []
    for piece in pieces:
        assert divmod(len(token_stream), 100) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        if not piece.start:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(rebuilt_docs[-1][2])
        for buffer in (token_stream, rebuilt_docs[-1][2]):
            buffer += np.frombuffer(piece.ids, "<u4").tolist()
    assert sort_rows(rebuilt_docs) == sort_rows(
        (r[0], len(ids := reference_token_ids(r[1])), ids) for r in ROWS
    )
    sort_keys = [(piece.copy, piece.curve_key) for piece in pieces]
    assert sort_keys == sorted(sort_keys)

    padded = b"".join(
        row.ids for row in sorted(packing.assemble_sequences(packed, 100, 7).collect())
    )
    assert np.frombuffer(padded, "<u4").tolist() == token_stream + [7] * (
        -len(token_stream) % 100
    )


def test_packing_is_independent_of_partitioning_and_extra_columns(spark, table_dir):
    pieces = queries.packed_pieces(spark, table_dir)
    repacked = packing.pack_documents(documents(spark, ROWS[::-1]).repartition(5))
    assert collect_sorted(pieces) == collect_sorted(
        repacked.selectExpr("*", "crc32(ids) ids_crc32"), *pieces.columns
    )


def test_packing_groups_documents_by_topic(spark):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(prose(i % 3, 5).split(), 60))) for i in range(300)]
    topics_by_sequence = defaultdict(set)
    for piece in packing.pack_documents(documents(spark, rows)).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.7


def test_duplicate_rows_are_numbered_and_packed_into_separate_sequences(
    spark, many_small_tasks
):
    rows = [(i, prose(i, 20)) for i in range(40) for _ in range(1 + i % 5)]
    pieces = packing.pack_documents(
        documents(spark, rows), sequence_tokens=100
    ).collect()
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == len(pieces)
    doc_copies = sorted(
        (piece.doc_id, piece.copy) for piece in pieces if piece.start == 0
    )
    assert doc_copies == [(i, copy) for i in range(40) for copy in range(1 + i % 5)]


def test_packs_all_copies_when_count_exceeds_laps(spark, many_small_tasks):
    pieces = packing.pack_documents(
        documents(spark, [(1, "a b c")] * 20), sequence_tokens=8, laps=3
    )
    assert collect_sorted(pieces, "sequence_id", "offset") == list(
        product(range(10), (0, 4))
    )
    assert collect_sorted(pieces, "copy") == [(copy,) for copy in range(20)]


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces = packing.pack_documents(documents(spark, [(1, "a b c")]))
    assert [
        (row.length, len(row.ids))
        for row in packing.assemble_sequences(pieces).collect()
    ] == [(4, 16)]


def test_empty_input(spark, folder):
    token_files.write_tokens(documents(spark, []), folder)
    assert token_files.read_tokens(spark, folder).collect() == []
    assert packing.pack_documents(documents(spark, [])).collect() == []
