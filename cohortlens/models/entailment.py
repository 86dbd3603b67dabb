"""A zero-shot scorer backed by a pretrained entailment (NLI) model running on ONNX Runtime."""

import json
from pathlib import Path

import numpy as np

from cohortlens.operators.zero_shot import PairScorer, Scorer, python_scorer

MAX_TOKENS = 512
WINDOW_OVERLAP = 32
WINDOWS_PER_BATCH = 32

# Maps each supported model input to the corresponding attribute of the tokenizer output.
_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def onnx_scorer(
    model_dir: str, max_tokens: int = MAX_TOKENS, overlap: int = WINDOW_OVERLAP
) -> Scorer:
    """A scorer from a folder with ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    Every executor must see the folder under that path and have ``onnxruntime`` and ``tokenizers``.
    A text longer than the model's input is read in overlapping windows, and it entails a hypothesis
    as strongly as its best window does, so no part of it is ignored.
    """

    def load_scorer() -> PairScorer:
        import onnxruntime
        import tokenizers

        folder = Path(model_dir)
        label_to_id = json.loads((folder / "config.json").read_text())["label2id"]
        (entailment_id,) = (
            idx
            for name, idx in label_to_id.items()
            if name.lower().startswith("entail")
        )
        tokenizer = tokenizers.Tokenizer.from_file(str(folder / "tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens, stride=overlap, strategy="only_first")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(str(folder / "model.onnx"), options)

        def score_windows(windows: list) -> np.ndarray:
            max_len = max(map(len, windows))

            def pad_field(field: str) -> np.ndarray:
                rows = [
                    getattr(window, field) + [0] * (max_len - len(window))
                    for window in windows
                ]
                return np.array(rows, np.int64)

            feeds = {
                item.name: pad_field(_FIELDS[item.name])
                for item in session.get_inputs()
            }
            return session.run(None, feeds)[0][:, entailment_id]

        def score_pairs(premises: list[str], hypotheses: list[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(list(zip(premises, hypotheses)))
            windows = [
                (pair_idx, window)
                for pair_idx, encoding in enumerate(encodings)
                for window in (encoding, *encoding.overflowing)
            ]
            windows.sort(key=lambda entry: len(entry[1]))
            max_scores = np.full(len(premises), -np.inf)
            for start in range(0, len(windows), WINDOWS_PER_BATCH):
                pair_indices, batch = zip(*windows[start : start + WINDOWS_PER_BATCH])
                np.maximum.at(max_scores, list(pair_indices), score_windows(batch))
            return max_scores

        return score_pairs

    return python_scorer(load_scorer)
