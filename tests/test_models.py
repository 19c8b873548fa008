"""Model inference tests. The service, API key and encoder weights are fake; no network is used."""

import io
import json
import urllib.error

import numpy as np
import pytest
from tests.made_up import issue
from threadmill.text.titles import categorize_with_hosted_model, complete_prompts_cached


def test_persistently_failing_prompts_are_recorded_with_errors(
    spark, tracker, warehouse
):
    complete_prompts_cached(
        spark, tracker(issues=[issue(1), issue(2, title="?")]), warehouse.root
    )
    (failed,) = warehouse.table("failed_prompts").read().collect()
    assert (
        failed.prompt.endswith(": ?")
        and failed.error == "ValueError: the title has no words"
    )


def lookup_model(weights: np.ndarray) -> bytes:
    """Build an ONNX embedding lookup model over `weights` by encoding protobuf fields by hand."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    def encode_field(number: int, *values) -> bytes:
        if isinstance(values[0], int):
            return encode_varint(8 * number) + encode_varint(values[0])
        return (
            encode_varint(8 * number + 2)
            + encode_varint(sum(map(len, values)))
            + b"".join(values)
        )

    def encode_value_info(number: int, name: bytes, element_type: int) -> bytes:
        return encode_field(
            number,
            encode_field(1, name),
            encode_field(2, encode_field(1, encode_field(1, element_type))),
        )

    float32, int64 = 1, 7
    node = encode_field(
        1,
        encode_field(1, b"w"),
        encode_field(1, b"input_ids"),
        encode_field(2, b"out"),
        encode_field(4, b"Gather"),
    )
    shape = [encode_field(1, size) for size in weights.shape]
    initializer = encode_field(
        5,
        *shape,
        encode_field(2, float32),
        encode_field(8, b"w"),
        encode_field(9, weights.tobytes())
    )
    graph_io = encode_value_info(11, b"input_ids", int64) + encode_value_info(
        12, b"out", float32
    )
    return (
        encode_field(1, 8)
        + encode_field(7, node, encode_field(2, b"lookup"), initializer, graph_io)
        + encode_field(8, encode_field(2, 13))
    )
