"""Export a logistic classifier to ONNX for serving outside Spark. The few protobuf fields needed are encoded directly."""

import json

import numpy as np

ELEMENT_TYPES = {"float32": 1, "int64": 7, "float64": 11}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(content))
                + content
            )
    return encoded


def _encode_value_info(name: str, dtype: str, shape: list[int | str]) -> bytes:
    dimensions = _encode_message(
        *(
            (1, _encode_message((1 if isinstance(size, int) else 2, size)))
            for size in shape
        )
    )
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, ELEMENT_TYPES[dtype]), (2, dimensions)))
            ),
        ),
    )


def graph(
    node_specs: list[tuple],
    initializers: dict,
    inputs: list[tuple],
    output: tuple,
    metadata: dict,
) -> bytes:
    """Serialize an ONNX model whose nodes are given as (operator, input names, output name) tuples."""
    nodes = [
        _encode_message(
            *((1, name) for name in input_names), (2, output_name), (4, op_type)
        )
        for op_type, input_names, output_name in node_specs
    ]
    tensors = [
        _encode_message(
            *((1, size) for size in array.shape), (2, ELEMENT_TYPES[array.dtype.name])
        )
        + _encode_message((8, name), (9, array.tobytes()))
        for name, array in initializers.items()
    ]
    graph_proto = _encode_message(
        *((1, node) for node in nodes),
        (2, "model"),
        *((5, tensor) for tensor in tensors),
        *((11, _encode_value_info(*input_spec)) for input_spec in inputs),
        (12, _encode_value_info(*output)),
    )
    metadata_props = [
        (14, _encode_message((1, key), (2, value))) for key, value in metadata.items()
    ]
    return _encode_message(
        (1, 8), (7, graph_proto), (8, _encode_message((2, 13))), *metadata_props
    )


def serialize_logistic_classifier(
    weights: dict[str, float], bias: float, named: bool = True
) -> bytes:
    """Serialize a logistic model to ONNX. ``named`` embeds the feature names, which :class:`OnnxClassifier` requires."""
    return graph(
        [
            ("MatMul", ["features", "weights"], "sum"),
            ("Add", ["sum", "bias"], "logit"),
            ("Sigmoid", ["logit"], "abuse"),
        ],
        {
            "weights": np.array([[weight] for weight in weights.values()]),
            "bias": np.array([bias]),
        },
        [("features", "float64", ["pairs", len(weights)])],
        ("abuse", "float64", ["pairs", 1]),
        {"feature_names": json.dumps(list(weights))} if named else {},
    )
