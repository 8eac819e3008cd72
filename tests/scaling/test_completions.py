"""Each task materializes only a small batch of prompts and completions as Python strings."""

import pyarrow as pa

from macroframe.operators.inference import PROMPT_BATCH_SIZE, _send


def test_prompts_are_completed_lazily_in_small_batches():
    texts = [str(number) for number in range(1000)]
    sent_prompts = []

    def fake_complete(prompt):
        sent_prompts.append(prompt)
        return f"re {prompt}", None

    results = _send(
        fake_complete,
        1,
        iter([pa.record_batch({"prompt_key": texts, "prompt": texts})]),
    )
    first_batch = next(results)
    assert len(first_batch) == len(sent_prompts) == PROMPT_BATCH_SIZE
    assert pa.Table.from_batches([first_batch, *results]).to_pylist() == [
        {"prompt_key": text, "completion": f"re {text}", "error": None}
        for text in texts
    ]
