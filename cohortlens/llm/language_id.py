"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads windows of UTF-8 bytes in both directions and labels every position; a document's
probabilities are the mean over its letters. It is trained in numpy by backpropagation through time.
Gates use ``x / (1 + |x|)`` instead of exponentials, which makes reading whole corpora affordable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 48
UNITS = 8

# Windows that are read side by side.
SIDE_BY_SIDE = 4096

# Bytes that count towards a document's language: ASCII letters and parts of other characters.
COUNTED = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])

_PARAMETERS = ("forward_in", "forward_state", "backward_in", "backward_state", "out", "bias")


@dataclass(frozen=True)
class LanguageModel:
    """The languages and the weights. Without languages every text is unknown."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _soft(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _read(steps: np.ndarray, table: np.ndarray, state: np.ndarray, keep: bool = False):
    """States after each step (steps x rows x units); with ``keep`` also what the gradient needs."""
    units = state.shape[0]
    states = np.zeros((len(steps) + 1, steps.shape[1], units), dtype=np.float32)
    kept = []
    for t, values in enumerate(steps):
        before = states[t]
        given, own = table.take(values, axis=0), before @ state
        gates = (_soft(given[:, : 2 * units] + own[:, : 2 * units]) + 1) * np.float32(0.5)
        update, reset = gates[:, :units], gates[:, units:]
        new = _soft(given[:, 2 * units :] + reset * own[:, 2 * units :])
        np.add(before, update * (new - before), out=states[t + 1])
        if keep:
            kept.append((update, reset, new, own[:, 2 * units :]))
    return states, kept


def _read_back(steps, state, states, kept, wanted):
    """Gradients of the table and the state weights, given those of the states."""
    units = state.shape[0]
    table_gradient = np.zeros((256, 3 * units), dtype=np.float32)
    state_gradient = np.zeros_like(state)
    carried = np.zeros_like(states[0])
    given = np.empty((*steps.shape, 3 * units), dtype=np.float32)
    for t in range(len(steps) - 1, -1, -1):
        update, reset, new, own = kept[t]
        before, change = states[t], wanted[t] + carried
        slope_update, slope_reset = (np.float32(0.5) * (1 - np.abs(2 * gate - 1)) ** 2 for gate in (update, reset))
        d_new = change * update * (1 - np.abs(new)) ** 2
        d_update = change * (new - before) * slope_update
        d_reset = d_new * own * slope_reset
        given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        state_gradient += before.T @ inner
        carried = change * (1 - update) + inner @ state.T
    np.add.at(table_gradient, steps.ravel(), given.reshape(-1, 3 * units))
    return table_gradient, state_gradient


def _probabilities(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def loss_and_gradients(weights: dict, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over the counted bytes of ``windows`` (rows x bytes), and its gradients."""
    steps = np.ascontiguousarray(windows.T)
    units = weights["forward_state"].shape[0]
    ahead, kept_ahead = _read(steps, weights["forward_in"], weights["forward_state"], keep=True)
    behind, kept_behind = _read(steps[::-1], weights["backward_in"], weights["backward_state"], keep=True)
    both = np.concatenate([ahead[1:], behind[:0:-1]], axis=2)
    found = _probabilities(both @ weights["out"] + weights["bias"])
    counted = COUNTED[steps]
    total = max(1, counted.sum())
    right = np.take_along_axis(found, np.broadcast_to(labels[None, :, None], (*steps.shape, 1)), axis=2)[..., 0]
    loss = float(-np.log(np.maximum(right, 1e-9))[counted].sum() / total)
    error = found.copy()
    error[:, np.arange(len(labels)), labels] -= 1
    error *= (counted / np.float32(total))[..., None].astype(np.float32)
    wanted = error @ weights["out"].T
    ahead_in, ahead_state = _read_back(steps, weights["forward_state"], ahead, kept_ahead, wanted[..., :units])
    behind_in, behind_state = _read_back(
        steps[::-1], weights["backward_state"], behind, kept_behind, wanted[::-1, :, units:]
    )
    flat = error.reshape(-1, error.shape[2])
    out = both.reshape(-1, 2 * units).T @ flat
    return loss, dict(zip(_PARAMETERS, (ahead_in, ahead_state, behind_in, behind_state, out, flat.sum(axis=0))))


def new_weights(languages: int, units: int, seed: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = ((256, 3 * units), (units, 3 * units), (256, 3 * units), (units, 3 * units), (2 * units, languages))
    weights = [random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    return dict(zip(_PARAMETERS, [*weights, np.zeros(languages, dtype=np.float32)]))


def as_windows(texts: list[bytes], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in rows of ``size``, zero-padded at each text's end, and each row's text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = -(-lengths // size)
    windows = np.zeros(int(rows.sum()) * size, dtype=np.uint8)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    shift = np.repeat((np.cumsum(rows) - rows) * size - (np.cumsum(lengths) - lengths), lengths)
    windows[np.arange(len(data)) + shift] = data
    return windows.reshape(-1, size), np.repeat(np.arange(len(texts)), rows)


def train(
    texts: list[str], languages: list[str], units: int = UNITS, rounds: int = 300, rows: int = 512, seed: int = 7
) -> LanguageModel:
    """Fit a model to labelled texts: ``rounds`` steps of Adam on ``rows`` windows each."""
    known = sorted(set(languages))
    windows, owner = as_windows([t.encode("utf-8", "surrogatepass") for t in texts])
    if not len(windows):
        return LanguageModel([], {})
    labels = np.array([known.index(language) for language in languages])[owner]
    by_language = [np.flatnonzero(labels == i) for i in range(len(known))]
    by_language = [rows_of for rows_of in by_language if len(rows_of)]
    weights = new_weights(len(known), units, seed)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    random = np.random.default_rng(seed)
    for step in range(1, rounds + 1):
        share = -(-rows // len(by_language))
        chosen = np.concatenate([random.choice(rows_of, share) for rows_of in by_language])
        _, gradients = loss_and_gradients(weights, windows[chosen], labels[chosen])
        rate = 0.01 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for k, gradient in gradients.items():
            mean[k] += 0.1 * (gradient - mean[k])
            square[k] += 0.01 * (gradient**2 - square[k])
            scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
            weights[k] = (weights[k] - rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return LanguageModel(known, weights)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The language and its probability for each text; unknown with 0 for null and texts without letters."""
    has_letter = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    if not model.languages or not has_letter.any():
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    weights = model.weights
    windows, owner = as_windows(
        [t.encode("utf-8", "surrogatepass") if ok else b"" for t, ok in zip(texts, has_letter)]
    )
    totals, units = np.zeros((len(texts), len(model.languages))), weights["forward_state"].shape[0]
    for first in range(0, len(windows), SIDE_BY_SIDE):
        steps = np.ascontiguousarray(windows[first : first + SIDE_BY_SIDE].T)
        ahead, _ = _read(steps, weights["forward_in"], weights["forward_state"])
        behind, _ = _read(steps[::-1], weights["backward_in"], weights["backward_state"])
        scores = ahead[1:] @ weights["out"][:units] + behind[:0:-1] @ weights["out"][units:] + weights["bias"]
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores *= (COUNTED[steps] / scores.sum(axis=2))[..., None]
        np.add.at(totals, owner[first : first + SIDE_BY_SIDE], scores.sum(axis=0))
    best = totals.argmax(axis=1)
    share = totals[np.arange(len(texts)), best] / np.maximum(totals.sum(axis=1), 1e-9)
    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, has_letter)]
    return names, [float(s) if ok else 0.0 for s, ok in zip(share, has_letter)]


def fit_language_model(
    labelled: DataFrame,
    sample: int = 2000,
    characters: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on ``sample`` of the labelled rows, with an excerpt of ``characters`` from each.

    The sample is drawn by a hash of the id, each language as often as the others where it has the
    rows; excerpts start anywhere in their text. Rows without text or language are left out.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = usable.groupBy(F.col(lang_col).alias("_lang")).agg(F.count("*").alias("_rows"))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_003))
    start = F.pmod(F.xxhash64(id_col, F.lit("start")), F.greatest(F.length(text_col) - characters, F.lit(0)) + 1) + 1
    excerpt = F.substring(F.col(text_col), start.cast("int"), F.lit(characters))
    rows = (
        usable.join(sizes, F.col(lang_col) == F.col("_lang"))
        .select(F.col("_lang"), excerpt.alias("_excerpt"), ((draw + 1) * F.col("_rows")).alias("_order"), id_col)
        .orderBy("_order", id_col)
        .limit(sample)
        .collect()
    )
    return train([r["_excerpt"] for r in rows], [r["_lang"] for r in rows])


def identified(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, read as a whole.

    Null texts and texts without a letter get ``und`` and 0.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = ([], [])
        values = texts.to_pylist()
        for first in range(0, len(values), 256):
            for column, part in zip(found, predict(model, values[first : first + 256])):
                column.extend(part)
        return pa.StructArray.from_arrays(
            [pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())], ["lang_pred", "score"]
        )

    return identify.asNondeterministic()(text)  # so that filters on the column do not run it again
