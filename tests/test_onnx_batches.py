"""Tests that a neural text model's memory usage is bounded regardless of input. Uses a synthetic checkpoint and texts."""

import onnxruntime

from memowatch.models.onnx_graphs import Graph
from memowatch.models.onnx_models import _build_text_scorer
from tests.onnx_files import make_text_checkpoint

CHECKPOINT_FILES = make_text_checkpoint(["joy"], {"rent": [1.0], "happy": [5.0]})
GRAPH = Graph(lambda: CHECKPOINT_FILES["model.onnx"], digest="")


def test_all_long_windows_are_scored_in_small_batches(monkeypatch):
    original_run = onnxruntime.InferenceSession.run
    batch_shapes = []

    def run_spy(session, output_names, input_feed):
        batch_shapes.append(input_feed["input_ids"].shape)
        return original_run(session, output_names, input_feed)

    monkeypatch.setattr(onnxruntime.InferenceSession, "run", run_spy)
    scorer = _build_text_scorer(
        GRAPH,
        CHECKPOINT_FILES["tokenizer.json"].decode(),
        max_length=512,
        batch_size=64,
    )
    texts = ["rent " * (511 * 71 - 1) + "happy", *(f"rent {i}" for i in range(64))]
    assert scorer(texts).ravel().tolist() == [515, *[1] * 64]
    long_batch_sizes = [
        num_windows for num_windows, seq_length in batch_shapes if seq_length == 512
    ]
    assert sum(long_batch_sizes) == 71 and max(long_batch_sizes) <= 2
    assert (64, 2) in batch_shapes


def test_memory_pattern_optimization_is_disabled():
    assert not GRAPH.session().get_session_options().enable_mem_pattern
