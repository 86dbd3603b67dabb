"""Tests for the ONNX scorer, using a stub model whose entailment logit counts 'rushed' tokens."""

import json

import numpy as np
import pytest

from cohortlens.models.entailment import onnx_scorer
from cohortlens.operators import zero_shot
from tests.support import make_df, collect_sorted

VOCABULARY = {"[PAD]": 0, "[UNK]": 1, "rushed": 2}
FLOAT, INT64 = 1, 7


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format used by ONNX models."""

    def encode_varint(value: int) -> bytes:
        high_bits = value >> 7
        return (
            bytes([value & 127 | 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([value])
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_logit_sum_model() -> bytes:
    """Build an ONNX model that looks up two logits per token and sums them over the sequence."""

    def encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
        return encode_protobuf_message(
            *((1, dim) for dim in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes())
        )

    def encode_value_info(name: str, data_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, data_type))))),
        )

    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, "weights"), (1, "input_ids"), (2, "per_token"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf_message(
                (1, "per_token"), (1, "axis"), (2, "summed"), (4, "ReduceSum")
            ),
        ),
        (
            1,
            encode_protobuf_message(
                (1, "summed"), (1, "axis"), (2, "logits"), (4, "Squeeze")
            ),
        ),
        (2, "counting"),
        (
            5,
            encode_tensor(
                "weights", FLOAT, np.array([[0, 0], [5, 0], [0, 1]], np.float32)
            ),
        ),
        (5, encode_tensor("axis", INT64, np.array([1], np.int64))),
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


@pytest.fixture
def model_dir(tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(VOCABULARY, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    config = {"label2id": {"CONTRADICTION": 0, "ENTAILMENT": 1}}
    (tmp_path / "config.json").write_text(json.dumps(config))
    (tmp_path / "model.onnx").write_bytes(build_logit_sum_model())
    return str(tmp_path)


def test_scores_every_pair_without_truncating_long_texts(spark, model_dir):
    texts = ["", "rushed", "calm " * 3000 + "rushed rushed rushed"]
    df = make_df(
        spark, {"feedback_text": "string"}, [(text,) for text in texts]
    ).coalesce(1)
    scorer = onnx_scorer(model_dir, max_tokens=64, overlap=8)
    logits = df.select(scorer(df.feedback_text, ["calm", "rushed"])).collect()
    assert [row[0] for row in logits] == [[0, 1], [1, 2], [3, 4]]
    assert (
        collect_sorted(zero_shot.classify(df, scorer), "predicted_category")
        == [("pacing",)] * 3
    )
