"""A small causal self-attention language model in NumPy, with backpropagation and an optimiser.

The model is a single attention block: embeddings, a masked head with a learned relative position
bias, a residual connection and a tanh activation. With a single head, the key projection is merged
into the query projection. The output is a two-level hierarchical softmax that predicts a frequency
class and then a symbol within it. This gives a normalised distribution while computing far fewer
logits per token than a full softmax.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise
from math import log, prod
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

WINDOWS_PER_BATCH = 1024

# Attention is computed in blocks so that the intermediate arrays fit in the per-core CPU cache.
_WINDOWS_PER_CACHE_BLOCK = 128

# A class of rare symbols can be large, so limit the number of logits computed at once.
_MAX_LOGITS = 2**22

# Converts logits to base 2, since exp2 is faster than exp.
_LOG2_E = 1 / log(2)

# Clipping to these limits keeps exponentials within float32 range without max subtraction.
_MAX_WEIGHT = 4.0
_MAX_ATTENTION_LOGIT = 30.0


@dataclass(frozen=True)
class ModelShape:
    """Model size hyperparameters.

    Attributes:
        width: the embedding and hidden state dimension. Must be even.
        window: the number of tokens in an attention window.
        stride: the number of trailing positions in a window that make predictions. Earlier
            positions are context only.
        symbols: the maximum number of embeddings, including one shared by all out-of-vocabulary
            ids. By default every id seen in training gets its own.
        classes: the maximum number of output classes.
    """

    width: int = 16
    window: int = 24
    stride: int = 16
    symbols: int | None = None
    classes: int = 24


class Weights(NamedTuple):
    """Named views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    value: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class Windows(NamedTuple):
    """Rows of ``window + 1`` symbols, with a scoring mask for the last ``stride`` of each row."""

    symbols: np.ndarray
    is_scored: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        """Select windows, casting their symbols to ``intp`` for use as indices."""
        return Windows(self.symbols[indices].astype(np.intp), self.is_scored[indices])


@dataclass(frozen=True)
class Vocabulary:
    """Maps token ids to model symbols, which are ordered by descending frequency.

    Attributes:
        symbol_of: the symbol for each id. The last id is the end-of-text token.
        log_share: the log probability of each id given its symbol; 0 if the symbol is not shared.
        frequency: the smoothed relative frequency of each symbol in the training data.
        class_bounds: the start offset of each class of symbols.
    """

    symbol_of: np.ndarray
    log_share: np.ndarray
    frequency: np.ndarray
    class_bounds: np.ndarray

    @classmethod
    def of(cls, id_counts: np.ndarray, shape: ModelShape) -> "Vocabulary":
        """Build a vocabulary of end-of-text and observed ids; all other ids share one symbol."""
        priority = np.append(id_counts[:-1], np.inf)
        max_ids = len(priority) if shape.symbols is None else shape.symbols - 1
        vocab_ids = np.argsort(-priority, kind="stable")[:max_ids]
        vocab_ids = vocab_ids[priority[vocab_ids] > 0]
        vocab_ids = vocab_ids[np.argsort(-id_counts[vocab_ids], kind="stable")]
        symbol_of = np.full(
            len(id_counts), len(vocab_ids), np.min_scalar_type(len(vocab_ids))
        )
        symbol_of[vocab_ids] = np.arange(len(vocab_ids))

        smoothed = id_counts + 1 / np.sqrt(len(id_counts))
        totals = np.bincount(symbol_of, smoothed)
        # Binning by square-root frequency keeps frequent classes small, which minimises compute.
        cum_sqrt = np.cumsum(np.sqrt(totals))
        ends = (
            np.searchsorted(
                cum_sqrt, np.linspace(0, cum_sqrt[-1], shape.classes + 1)[1:-1]
            )
            + 1
        )
        class_bounds = np.unique([0, *ends, len(totals)])
        log_share = np.log(smoothed / totals[symbol_of])
        return cls(
            symbol_of,
            log_share,
            (totals / totals.sum()).astype(np.float32),
            class_bounds,
        )

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class index of each symbol."""
        sizes = np.diff(self.class_bounds)
        return np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )

    @cached_property
    def class_frequency(self) -> np.ndarray:
        """The relative frequency of each class in the training data."""
        return row_sums(self.frequency, self.class_bounds, np.float32)

    @cached_property
    def choices(self) -> tuple[np.ndarray, np.ndarray, list[slice]]:
        """The softmax candidates for each class: all classes, then the symbols in that class.

        Returns:
            The candidates' indices into the concatenated classes and symbols; their frequencies,
            with one row for classes and one for symbols; and the slice for each class.
        """
        n_classes = len(self.class_frequency)
        groups = [
            np.r_[:n_classes, lo:hi]
            for lo, hi in pairwise(self.class_bounds + n_classes)
        ]
        indices = np.concatenate(groups)
        frequency = np.append(self.class_frequency, self.frequency)[indices]
        slices = [
            slice(*bounds)
            for bounds in pairwise(accumulate(map(len, groups), initial=0))
        ]
        return (
            indices,
            frequency * np.array([indices < n_classes, indices >= n_classes]),
            slices,
        )


@dataclass(frozen=True)
class AttentionModel:
    """A language model with a flat ``parameters`` vector, so that replicas are easy to average."""

    shape: ModelShape
    vocabulary: Vocabulary
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, id_counts: np.ndarray, shape: ModelShape = ModelShape()
    ) -> "AttentionModel":
        """Initialise a model that predicts unigram frequencies. The last id is end-of-text."""
        model = cls(shape, Vocabulary.of(id_counts, shape), np.zeros(0, np.float32))
        model = replace(
            model, parameters=np.zeros(sum(map(prod, model._layout)), np.float32)
        )
        weights = model.split(model.parameters)
        rng = np.random.default_rng(0)
        weights.embedding[:] = rng.normal(0, 0.5, weights.embedding.shape)
        for matrix in (weights.query, weights.value):
            matrix[:] = rng.normal(0, 0.5 / np.sqrt(shape.width), matrix.shape)
        weights.distance[:] = np.maximum(2 - np.abs(np.arange(shape.window) - 1), -2)
        return model

    def split(self, vector: np.ndarray) -> Weights:
        """Split a flat vector with the same layout as ``parameters`` into named views."""
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self._layout])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._layout))
        )

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        """Split texts into overlapping windows and return them with per-text window offsets.

        Every token and end-of-text symbol is scored once. Texts are left-padded with end-of-text
        symbols, so no window crosses into another text.
        """
        window = self.shape.window
        stride = self.shape.stride
        padding = window - stride + 1
        lengths = np.diff(offsets)
        n_windows = lengths // stride + 1
        padded_offsets = lengths_to_offsets(n_windows * stride + padding)
        padded = np.full(padded_offsets[-1] + window + 1, self.vocabulary.symbol_of[-1])
        symbols = self.vocabulary.symbol_of.take(ids)
        for dest, (start, end) in zip(
            (padded_offsets + padding).tolist(), pairwise(offsets.tolist())
        ):
            padded[dest : dest + end - start] = symbols[start:end]

        starts = concat_ranges(0, n_windows) * stride
        all_windows = np.lib.stride_tricks.sliding_window_view(padded, window + 1)
        is_scored = (
            np.arange(stride) <= (np.repeat(lengths, n_windows) - starts)[:, None]
        )
        return Windows(
            all_windows[np.repeat(padded_offsets[:-1], n_windows) + starts], is_scored
        ), lengths_to_offsets(n_windows)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, including its end-of-text token."""
        windows, window_offsets = self.windows(ids, offsets)
        totals = np.zeros(len(windows.symbols))
        layers = self._layers()
        for batch in _block_slices(len(totals), WINDOWS_PER_BATCH):
            totals[batch] = self._evaluate(*layers, windows.take(batch)).sum(axis=1)
        log_shares = row_sums(self.vocabulary.log_share.take(ids), offsets)
        return row_sums(totals, window_offsets) + log_shares

    def evaluate(
        self, windows: Windows, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log probability of each scored symbol, with 0 at masked positions.

        If given, ``gradient`` must be zero-initialised and receives the gradient of their sum.
        """
        grads = None if gradient is None else self.split(gradient)
        return self._evaluate(*self._layers(), windows, grads)

    def _layers(self) -> tuple["_Head", "_Output"]:
        weights = self.split(self.parameters)
        return _Head(weights, self._distances), _Output(weights, self.vocabulary)

    def _evaluate(
        self,
        head: "_Head",
        output: "_Output",
        windows: Windows,
        grads: Weights | None = None,
    ) -> np.ndarray:
        inputs = windows.symbols[:, :-1].copy()
        hidden = np.empty(
            (len(inputs), self.shape.stride, self.shape.width), self.parameters.dtype
        )
        blocks = _block_slices(len(inputs), _WINDOWS_PER_CACHE_BLOCK)
        forward_passes = (
            head.forward(inputs[block], hidden[block]) for block in blocks
        )
        caches = [cache for cache in forward_passes if grads]
        log_probs, d_states, inverse_order = output.predict(hidden, windows, grads)
        while caches:
            head.backward(
                caches.pop(), _take_rows(d_states, inverse_order[blocks.pop()]), grads
            )
        return log_probs[inverse_order]

    @cached_property
    def _layout(self) -> list[tuple[int, ...]]:
        width = self.shape.width
        proj_shape = (self.shape.width, self.shape.width)
        vocab_shape = (len(self.vocabulary.frequency), width)
        class_shape = (len(self.vocabulary.class_frequency), width)
        return [
            vocab_shape,
            proj_shape,
            (self.shape.window,),
            proj_shape,
            class_shape,
            vocab_shape,
        ]

    @cached_property
    def _distances(self) -> np.ndarray:
        """The relative position of each (key, query) pair; negative if the key is in the future."""
        positions = np.arange(self.shape.window)
        return positions[-self.shape.stride :] - positions[:, None]


class _Head:
    """The attention block. Maps a window to the hidden states of its last ``stride`` positions.

    Attention scores have one row per key and one column per query, which is the faster layout for
    these small matrix multiplications.
    """

    def __init__(self, weights: Weights, distances: np.ndarray):
        self._weights = weights
        self._distances = distances.clip(0).ravel()
        self._prior = np.exp(weights.distance)[distances] * (distances >= 0)
        self._stride = distances.shape[1]
        self._query = weights.query * _LOG2_E
        self._ones = np.ones(
            (len(weights.distance), len(weights.value)), weights.value.dtype
        )

    def forward(self, inputs: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fill ``hidden`` in place and return the activations needed by ``backward``."""
        weights = self._weights
        embedded = _take_rows(weights.embedding, inputs)
        query_states = embedded[:, -self._stride :].copy()
        scores = embedded @ _transposed_matmul(query_states, self._query)
        if max(scores.max(), -scores.min()) > _MAX_ATTENTION_LOGIT:
            scores.clip(-_MAX_ATTENTION_LOGIT, _MAX_ATTENTION_LOGIT, scores)
        np.exp2(scores, scores)
        scores *= self._prior
        context = scores.mT @ embedded
        score_sums = scores.mT @ self._ones
        context /= score_sums
        query_states += _stacked_matmul(context, weights.value)
        np.tanh(query_states, hidden)
        return inputs, scores, score_sums, context, hidden

    def backward(self, cache: tuple, d_hidden: np.ndarray, grads: Weights) -> None:
        """Backpropagate ``d_hidden`` and accumulate the parameter gradients into ``grads``."""
        inputs, scores, score_sums, context, hidden = cache
        weights = self._weights
        value_t = self._weights.value.T.copy()
        hidden *= hidden
        d_hidden *= np.subtract(1, hidden, hidden)
        grads.value[:] += _sum_outer_products(context, d_hidden)
        d_scaled = np.divide(d_hidden, score_sums, score_sums)
        d_weighted_sums = _stacked_matmul(d_scaled, value_t)
        embedded = _take_rows(weights.embedding, inputs)
        d_logits = embedded @ _transposed_matmul(d_scaled, value_t)
        context *= d_weighted_sums
        d_logits -= _stacked_matmul(context, self._ones[:1].T).mT.repeat(
            len(self._ones), axis=1
        )
        d_logits *= scores
        grads.distance[:] += np.bincount(self._distances, d_logits.sum(axis=0).ravel())

        d_embedded = scores @ d_weighted_sums
        query_states = embedded[:, -self._stride :].copy()
        d_queries = d_logits.mT @ embedded
        d_embedded += d_logits @ _stacked_matmul(query_states, weights.query)
        grads.query[:] += _sum_outer_products(query_states, d_queries)
        d_hidden += _stacked_matmul(d_queries, weights.query.T.copy())
        d_embedded[:, -self._stride :] += d_hidden
        # The scatter-add is much faster on flat arrays with float pairs viewed as complex numbers.
        pair_dtype = np.result_type(d_embedded.dtype, np.complex64)
        indices = _take_rows(self._pair_numbers, inputs).ravel()
        np.add.at(
            grads.embedding.ravel().view(pair_dtype),
            indices,
            d_embedded.ravel().view(pair_dtype),
        )

    @cached_property
    def _pair_numbers(self) -> np.ndarray:
        n_symbols, width = self._weights.embedding.shape
        return np.arange(n_symbols * width // 2).reshape(n_symbols, -1)


class _Output:
    """The two-level softmax. Groups states by target class so one matmul covers both levels."""

    def __init__(self, weights: Weights, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._class_count = len(weights.class_output)
        self._numbers, self._priors, self._parts = vocabulary.choices
        output_weights = np.concatenate([weights.class_output, weights.symbol_output])
        self._output = output_weights.take(self._numbers, axis=0)
        self._base_two = self._output * _LOG2_E

    def predict(
        self, hidden: np.ndarray, windows: Windows, grads: Weights | None
    ) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Score the windows' targets, accumulating gradients into ``grads`` if it is given.

        Returns:
            The log probabilities and the hidden state gradients (None without ``grads``), both
            sorted by class; and the index of each window's targets in that sorted order.
        """
        n_classes, (_, stride, width) = self._class_count, hidden.shape
        targets = windows.symbols[:, -stride:].ravel()
        classes = self._vocabulary.class_of.take(targets)
        classes[~windows.is_scored.ravel()] = n_classes
        order = np.argsort(classes, kind="stable")
        offsets = classes.searchsorted(
            np.arange(n_classes + 1, dtype=classes.dtype), sorter=order
        )
        flat = hidden.reshape(-1, width)
        targets = targets[order]

        probs = np.ones(len(flat), flat.dtype)
        d_output = grads and np.zeros_like(self._output)
        d_states = grads and np.empty_like(flat)
        for class_id, (start, end) in enumerate(pairwise(offsets.tolist())):
            class_slice = self._parts[class_id]
            for rows in _block_slices(
                end,
                max(_MAX_LOGITS // (class_slice.stop - class_slice.start), 1),
                start,
            ):
                grad_buffers = grads and (d_output[class_slice], d_states[rows])
                states = _take_rows(flat, order[rows])
                probs[rows] = self._softmax(
                    class_id, states, targets[rows], grad_buffers
                )

        if grads:
            d_states[offsets[-1] :] = 0
            d_output *= self._priors.sum(axis=0)[:, None]
            is_class = self._numbers < n_classes
            d_classes = d_output.compress(is_class, 0).reshape(
                n_classes, n_classes, width
            )
            grads.class_output[:] += d_classes.sum(axis=0)
            grads.symbol_output[:] += d_output.compress(~is_class, 0)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))
        return log_probs, d_states, inverse_order.reshape(-1, stride)

    def _softmax(
        self,
        class_id: int,
        states: np.ndarray,
        targets: np.ndarray,
        grad_buffers: tuple[np.ndarray, np.ndarray] | None,
    ) -> np.ndarray:
        """Return the probability of each state's target. All targets must be in ``class_id``.

        If given, ``grad_buffers`` receives the log probability gradients with respect to the
        class's output rows (each divided by its prior) and with respect to ``states``.
        """
        n_classes = self._class_count
        class_slice = self._parts[class_id]
        priors = self._priors[:, class_slice]
        scores = self._base_two[class_slice] @ states.T
        np.exp2(scores, scores)
        target_rows = targets + (n_classes - self._vocabulary.class_bounds[class_id])
        target_idx = target_rows * len(states) + np.arange(len(states))
        flat_scores = scores.ravel()
        scales = 1 / (priors @ scores)
        class_prior = priors[0, class_id]
        target_prior = priors[1][target_rows]
        class_probs = scores[class_id] * class_prior * scales[0]
        conditional_probs = flat_scores[target_idx] * target_prior * scales[1]
        if grad_buffers:
            # Logit gradients divided by the priors, which are cheaper to apply to small matrices.
            scores[:n_classes] *= -scales[0]
            scores[n_classes:] *= -scales[1]
            scores[class_id] = (1 - class_probs) / class_prior
            flat_scores[target_idx] = (1 - conditional_probs) / target_prior
            grad_buffers[0][:] += scores @ states
            np.matmul(scores.T, self._weighted[class_slice], grad_buffers[1])
        return class_probs * conditional_probs

    @cached_property
    def _weighted(self) -> np.ndarray:
        return self._priors.sum(axis=0)[:, None] * self._output


class Trainer:
    """Trains a copy of a model with the Adam optimiser.

    Attributes:
        model: the copy being trained.
        tokens: the number of tokens trained on so far.
    """

    def __init__(self, model: AttentionModel):
        self.model = replace(model, parameters=model.parameters.copy())
        self.tokens = 0
        self._mean, self._square = np.zeros((2, len(model.parameters)), np.float32)
        self._steps = 0
        # Scale down the learning rate of the projection matrices, since an update can change their
        # outputs by up to the width times the step size.
        self._pace = np.ones_like(model.parameters)
        lr_scales = model.split(self._pace)
        lr_scales.query[:] = lr_scales.value[:] = 1 / model.shape.width

    def step(self, windows: Windows, learning_rate: float) -> None:
        """Take one gradient ascent step on the log probability of a batch."""
        parameters = self.model.parameters
        gradient = np.zeros_like(parameters)
        self.model.evaluate(windows, gradient)
        self.tokens += np.count_nonzero(windows.is_scored)
        self._steps += 1
        # The epsilon stops the moments of unused parameters decaying into slow subnormal floats.
        gradient += 1e-12
        delta = gradient - self._mean
        self._mean += np.multiply(delta, 0.1, delta)
        np.subtract(np.square(gradient, gradient), self._square, delta)
        self._square += np.multiply(delta, 0.01, delta)
        bias_corrected_lr = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        np.multiply(self._pace, bias_corrected_lr, delta)
        delta *= self._mean
        delta /= np.add(np.sqrt(self._square, gradient), 0.1, gradient)
        parameters += delta
        parameters.clip(-_MAX_WEIGHT, _MAX_WEIGHT, parameters)


def _take_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]``, assuming that all indices are in bounds."""
    return table.take(indices, axis=0, mode="clip")


def _block_slices(end: int, block_size: int, offset: int = 0) -> list[slice]:
    return [
        slice(start, min(start + block_size, end))
        for start in range(offset, end, block_size)
    ]


def _stacked_matmul(stacked: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``stacked @ matrix`` with a single matmul instead of one per window."""
    return (stacked.reshape(-1, len(matrix)) @ matrix).reshape(*stacked.shape[:-1], -1)


def _transposed_matmul(stacked: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``(stacked @ matrix).mT`` in a memory layout that makes the next matmul fast."""
    return matrix.T @ stacked.mT


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding vectors in ``left`` and ``right``."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
