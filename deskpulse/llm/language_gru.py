"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads running text forwards and backwards, in windows that
overlap, and labels every byte with language probabilities, spaces, digits and
punctuation included; a document's probabilities are the mean over all its
bytes. It is trained in numpy by backpropagation through time on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: A window labels this many bytes, and reads MARGIN bytes more on either side for context.
CORE, MARGIN = 224, 16
#: Bytes of a passage in training.
PASSAGE = 64
#: Windows that are labelled at once.
WINDOWS = 1024
#: Texts that are read at once.
TEXTS = 250

#: Byte 0 stands between texts, so inside them it becomes a space.
NO_ZERO = bytes([32, *range(1, 256)])


def bytes_of(text: str) -> bytes:
    """The lower-cased text as the network reads it."""
    return text.lower().encode("utf-8", "replace").translate(NO_ZERO)


def _run(inputs: np.ndarray, w: np.ndarray, u: np.ndarray, steps: list | None = None) -> np.ndarray:
    """States (time, batch, unit) of one gated recurrent layer; inputs (time, batch) are bytes, w embeds them for the three gates.

    Byte 0 sets the state back, so nothing passes from one text to the next.
    """
    n = u.shape[0]
    u_gates, u_new = np.ascontiguousarray(u[:, : 2 * n]), np.ascontiguousarray(u[:, 2 * n :])
    state = np.zeros((inputs.shape[1], n), np.float32)
    states = np.empty((*inputs.shape, n), np.float32)
    for t, symbols in enumerate(inputs):
        x = w.take(symbols, axis=0, mode="clip")
        gates = state @ u_gates
        gates += x[:, : 2 * n]
        # The sigmoid function, by the faster tanh.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :n], gates[:, n:]
        new = (reset * state) @ u_new
        new += x[:, 2 * n :]
        np.tanh(new, out=new)
        if steps is not None:
            steps.append((state, update, reset, new))
        state = new + update * (state - new)
        state[symbols == 0] = 0
        states[t] = state
    return states


def _run_back(inputs: np.ndarray, u: np.ndarray, steps: list, into: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of w and u in _run; into are those of its states."""
    n = u.shape[0]
    later, du = np.zeros_like(into[0]), np.zeros_like(u)
    slopes = np.empty((*inputs.shape, 3 * n), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        state, update, reset, new = steps[t]
        d = (into[t] + later) * (inputs[t] != 0)[:, None]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (state - new) * update * (1 - update)
        d_held = d_new @ u[:, 2 * n :].T
        d_reset = d_held * state * reset * (1 - reset)
        d_gates = np.concatenate([d_update, d_reset], axis=1)
        later = d * update + d_held * reset + d_gates @ u[:, : 2 * n].T
        du[:, : 2 * n] += state.T @ d_gates
        du[:, 2 * n :] += (reset * state).T @ d_new
        slopes[t, :, : 2 * n], slopes[t, :, 2 * n :] = d_gates, d_new
    of_byte = (inputs.reshape(1, -1) == np.arange(256)[:, None]).astype(np.float32)
    return of_byte @ slopes.reshape(-1, 3 * n), du


def _scores(states: np.ndarray, out: np.ndarray) -> np.ndarray:
    """What the states of one direction add to the score of each language (language, time, batch)."""
    return (out.T @ states.reshape(-1, states.shape[2]).T).reshape(-1, *states.shape[:2])


def _probabilities(scores: np.ndarray, model: dict) -> np.ndarray:
    """Language probabilities from the added scores of both directions, which they replace."""
    scores += model["bias"][:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def label_bytes(inputs: np.ndarray, model: dict) -> np.ndarray:
    """Language probabilities (language, time, batch) of every byte of inputs (time, batch)."""
    n = len(model["u0"])
    # States take most of the memory, so those of one direction are gone before the other begins.
    back = _scores(_run(inputs[::-1], model["w1"], model["u1"]), model["out"][n:])[:, ::-1]
    scores = _scores(_run(inputs, model["w0"], model["u0"]), model["out"][:n])
    scores += back
    return _probabilities(scores, model)


def train(texts: list[str], labels: list[str], hidden: int = 12, steps: int = 250, batch: int = 64) -> dict:
    """Fit the network to texts and their languages; the same input gives the same model.

    Each step draws passages of running text, languages being equally likely,
    and follows the gradient of the mean cross-entropy over their bytes (Adam).
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(3)
    n = len(languages)
    model = {
        "w0": random.normal(0, 0.1, (256, 3 * hidden)),
        "w1": random.normal(0, 0.1, (256, 3 * hidden)),
        "u0": random.normal(0, 0.3, (hidden, 3 * hidden)),
        "u1": random.normal(0, 0.3, (hidden, 3 * hidden)),
        "out": random.normal(0, 0.1, (2 * hidden, n)),
        "bias": np.zeros(n),
    }
    model = {k: v.astype(np.float32) for k, v in model.items()}
    of: dict[str, list[bytes]] = {language: [] for language in languages}
    for language, text in zip(labels, texts, strict=True):
        of[language].append(bytes_of(text))
    end = bytes(PASSAGE)
    running = [np.frombuffer(b"\0".join(of[language]) + end, np.uint8) for language in languages]
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1 if n else 1):
        target = random.integers(n, size=batch)
        starts = (random.random(batch) * [len(running[k]) - PASSAGE for k in target]).astype(np.int64)
        inputs = np.stack([running[k][s : s + PASSAGE] for k, s in zip(target, starts, strict=True)], axis=1)
        ahead_steps, back_steps = [], []
        ahead = _run(inputs, model["w0"], model["u0"], ahead_steps)
        back = _run(inputs[::-1], model["w1"], model["u1"], back_steps)[::-1]
        error = _probabilities(_scores(ahead, model["out"][:hidden]) + _scores(back, model["out"][hidden:]), model)
        error[target, :, np.arange(batch)] -= 1
        real = inputs != 0
        error *= real / np.float32(max(1, real.sum()))
        error = error.transpose(1, 2, 0)
        flat = error.reshape(-1, n)
        slopes = {
            "out": np.concatenate([ahead.reshape(-1, hidden).T @ flat, back.reshape(-1, hidden).T @ flat]),
            "bias": flat.sum(axis=0),
        }
        slopes["w0"], slopes["u0"] = _run_back(inputs, model["u0"], ahead_steps, error @ model["out"][:hidden].T)
        slopes["w1"], slopes["u1"] = _run_back(inputs[::-1], model["u1"], back_steps, (error @ model["out"][hidden:].T)[::-1])
        rate = 0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for k, slope in slopes.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.001 * (slope * slope - square[k])
            model[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return model | {"languages": languages}


def learn_languages(labelled: DataFrame, documents: int = 300, chars: int = 3000) -> dict:
    """Train on labelled documents (text, lang), of which a bounded sample reaches the driver.

    Takes every non-null value of lang, and of each about `documents` texts
    with a letter, chosen by the hash of the text; of a longer text, a passage
    of `chars` characters from anywhere in it serves. Without labelled texts
    the model knows no language.
    """
    usable = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return {"languages": []}
    share = F.element_at(F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], documents / r["count"])]), F.col("lang"))
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.lit(1), F.char_length("text") - chars + 1)).cast("int")
    sample = (
        usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
        .select("lang", F.substring(F.col("text"), place + 1, F.lit(chars)).alias("text"))
        .distinct()
        .collect()
    )
    sample.sort()
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def mean_labels(texts: list[bytes], model: dict) -> np.ndarray:
    """Mean language probabilities (text, language) over the bytes of texts, none of them empty.

    Every text starts a window of its own, so equal texts get equal labels.
    """
    counts = np.array([len(t) // CORE + 1 for t in texts])
    data = b"".join([bytes(MARGIN), *(t.ljust(c * CORE, b"\0") for t, c in zip(texts, counts, strict=True)), bytes(MARGIN)])
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), CORE + 2 * MARGIN)[::CORE]
    sums = np.empty((len(windows), len(model["languages"])))
    at_once = max(1, WINDOWS * 8 // max(8, len(model["languages"])))
    for at in range(0, len(windows), at_once):
        inputs = np.ascontiguousarray(windows[at : at + at_once].T)
        labels = label_bytes(inputs, model)
        labels *= inputs != 0
        sums[at : at + at_once] = labels[:, MARGIN:-MARGIN].sum(axis=1).T
    of_text = np.add.reduceat(sums, np.cumsum(counts) - counts, axis=0)
    return of_text / of_text.sum(axis=1, keepdims=True)


def language_of(text: Column, model: Broadcast) -> Column:
    """Struct (lang, score) of whole texts: the likeliest learned language and its mean probability.

    A null text, one without a letter, or a model without languages give `und`
    and 0. Very long texts are read window by window, like all others.
    """

    @F.arrow_udf("lang string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = model.value
        languages = known["languages"]
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for start in range(0, len(texts), TEXTS):
                some = texts.slice(start, TEXTS).to_pylist()
                lettered = [i for i, t in enumerate(some) if languages and t and any(map(str.isalpha, t))]
                if lettered:
                    means = mean_labels([bytes_of(some[i]) for i in lettered], known)
                    places = start + np.array(lettered)
                    names[places] = np.array(languages, object)[means.argmax(axis=1)]
                    scores[places] = means.max(axis=1).clip(0, 1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predicted(text)
